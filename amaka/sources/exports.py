"""Raw questionnaire exports: comma-separated files whose columns move between waves.

A codebook says what each source column means and which labels its codes have.
It, and the list of files, are small lookups; only the data lines grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.functions.columns import squish
from amaka.session import run_folder
from amaka.sources.tables import read_table, read_written, write_table

MISSING = ("", "nan", "NA")  # how exports write a missing cell
NUMBERS = ("amount", "owed", "months")


def code_or_label(c: F.Column) -> F.Column:
    """What codes and labels are compared by: lower case, single spaces, ``7.0`` as ``7``."""
    return F.regexp_replace(F.lower(squish(c)), r"^([0-9]+)\.0+$", "$1")


def line_cells(text: F.Column, width: int) -> F.Column:
    """The first ``width`` cells of a comma-separated line; those it lacks are null.

    Cells may be quoted, with inner quotes doubled.
    """
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(text, schema, {"escape": '"'})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def read_exports(files: DataFrame, lines: DataFrame, codebook: DataFrame) -> DataFrame:
    """Every export line with its answers by source column.

    Returns (section, wave, file_id, src_row, answers). ``answers`` maps the
    lower-case source name to the cell, null where it is missing. Coded columns
    hold value labels, whether the file has codes or labels; a code without a
    label is null. Lines that were cut short keep the cells they have, and
    surplus cells are ignored.
    """
    names = F.transform(F.split("header", ","), lambda n: F.lower(F.trim(n)))
    width = files.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    source = F.lower("source_name")
    entry = F.concat_ws("=", source, code_or_label(F.col("code")))
    label = F.concat_ws("=", source, code_or_label(F.col("label")))
    coded = codebook.where("code IS NOT NULL").select(
        "wave", "section", source.alias("source"), F.explode(F.array(entry, label)).alias("entry"), "label"
    )
    labels = coded.distinct().groupBy("wave", "section").agg(
        F.map_from_entries(F.collect_list(F.struct("entry", "label"))).alias("labels"),
        F.collect_set("source").alias("coded"),
    )
    files = files.select("file_id", "wave", "section", names.alias("names"))
    files = files.join(F.broadcast(labels), ["wave", "section"], "left")

    def answer(name: F.Column, cell: F.Column) -> F.Column:
        text = F.when(~F.trim(cell).isin(*MISSING), F.trim(cell))
        found = F.try_element_at("labels", F.concat_ws("=", name, code_or_label(text)))
        return F.when(F.coalesce(F.array_contains("coded", name), F.lit(False)), found).otherwise(text)

    cells = F.slice("cells", F.lit(1), F.size("names"))
    answers = F.map_from_arrays("names", F.zip_with("names", cells, answer))
    rows = lines.select("file_id", "line_id", line_cells(F.col("text"), width).alias("cells")).join(files, "file_id")
    return rows.select("section", "wave", "file_id", F.col("line_id").alias("src_row"), answers.alias("answers"))


def harmonize(rows: DataFrame, codebook: DataFrame) -> DataFrame:
    """Answers of `read_exports` under one schema for all waves.

    Returns (section, wave, src_row, hh, kind, amount, owed, months, note); a
    field that a section doesn't ask is null, as are words in number fields.
    """
    fields = codebook.where("field IS NOT NULL").groupBy("wave", "section").agg(
        F.map_from_entries(F.collect_list(F.struct("field", F.lower("source_name")))).alias("fields")
    )

    def field(name: str) -> F.Column:
        text = F.try_element_at("answers", F.try_element_at("fields", F.lit(name)))
        return (text.try_cast("double") if name in NUMBERS else text).alias(name)

    return rows.join(F.broadcast(fields), ["wave", "section"]).select(
        "section", "wave", "src_row", *[field(f) for f in ("hh", "kind", *NUMBERS, "note")]
    )


def ingest_survey_exports(spark: SparkSession, root: str) -> DataFrame:
    """Read all raw section exports and save them per section and wave."""
    tables = [read_table(spark, root, f"export_{name}") for name in ("files", "lines", "codebook")]
    folder = run_folder(spark, "survey_exports")
    write_table(read_exports(*tables), folder, ["section", "wave"])
    return read_written(spark, folder).select("section", "wave", "file_id", "src_row", "answers")


def harmonize_wave_schemas(spark: SparkSession, root: str) -> DataFrame:
    """The sections of all waves' exports under one schema."""
    files, lines, codebook = [read_table(spark, root, f"export_{name}") for name in ("files", "lines", "codebook")]
    return harmonize(read_exports(files, lines, codebook), codebook)
