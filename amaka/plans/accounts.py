"""Household accounts per wave: consumption, earnings, other income, rents,
livestock, assets and household traits.

Each account is one grouped aggregation to (hh, wave) over the canonical
section rows, with conditional sums instead of separate passes per part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.functions.columns import row_sum, squish, zero_to_null
from amaka.operators.order_stats import exact_quantiles
from amaka.operators.relational import outer_join_all
from amaka.plans.cleaning import diary_lines, member_rows
from amaka.session import run_folder
from amaka.sources.tables import read_table, read_written, write_table

KEY = ["hh", "wave"]

# ---------------------------------------------------------------- consumption
FOOD_WEEKS = 52  # food diaries cover 7 days
NONDURABLE_MONTHS = 12  # non-durables cover 30 days; durables 12 months
ANIMAL_PRODUCT_ITEMS = (117, 125)  # own-produced animal products, first and last food code

CONSUMPTION_COLUMNS = [
    "hh", "wave", "cfood_purch", "cfood_own", "cfood_gift", "cfood", "cnodur", "cdur",
    "c_animal_own", "ctotal", "ctotal_dur", "ctotal_gift", "ctotal_own", "ctotal_nogift",
]


def consumption_from_lines(lines: DataFrame, **more: F.Column) -> DataFrame:
    """Annual consumption per (hh, wave) from canonical diary lines (one pass).

    ``more`` names further aggregates of a household's lines.
    """
    sec = F.col("section")

    def total(expr: F.Column) -> F.Column:
        return F.coalesce(F.sum(expr), F.lit(0.0))

    def part(section: str, c: str) -> F.Column:
        return total(F.when(sec == section, F.col(c)))

    lo, hi = ANIMAL_PRODUCT_ITEMS
    agg = lines.groupBy(*KEY).agg(
        (part("food", "purch_home_value") + part("food", "purch_away_value")).alias("__f_purch"),
        part("food", "own_value").alias("__f_own"),
        part("food", "gift_value").alias("__f_gift"),
        part("nondurable", "purch_home_value").alias("__n_purch"),
        part("nondurable", "own_value").alias("__n_own"),
        part("nondurable", "gift_value").alias("__n_gift"),
        (part("durable", "purch_home_value") + part("durable", "own_value") + part("durable", "gift_value")).alias(
            "cdur"
        ),
        total(F.when((sec == "food") & F.col("item_code").between(lo, hi), F.col("own_value"))).alias("__animal"),
        *[a.alias(name) for name, a in more.items()],
    )
    w, m = FOOD_WEEKS, NONDURABLE_MONTHS
    out = agg.select(
        *KEY,
        (F.col("__f_purch") * w).alias("cfood_purch"),
        (F.col("__f_own") * w).alias("cfood_own"),
        (F.col("__f_gift") * w).alias("cfood_gift"),
        ((F.col("__n_purch") + F.col("__n_own") + F.col("__n_gift")) * m).alias("cnodur"),
        "cdur",
        (F.col("__animal") * w).alias("c_animal_own"),
        (F.col("__n_gift") * m).alias("__ngift12"),
        (F.col("__n_own") * m).alias("__nown12"),
        *more,
    )
    out = out.withColumn("cfood", F.col("cfood_purch") + F.col("cfood_own") + F.col("cfood_gift"))
    out = out.withColumn("ctotal", F.col("cfood") + F.col("cnodur"))
    out = out.withColumns(
        {
            "ctotal_dur": F.col("ctotal") + F.col("cdur"),
            "ctotal_gift": F.col("cfood_gift") + F.col("__ngift12"),
            "ctotal_own": F.col("cfood_own") + F.col("__nown12"),
        }
    )
    out = out.withColumn("ctotal_nogift", F.col("ctotal") - F.col("ctotal_gift"))
    return out.select(*CONSUMPTION_COLUMNS, *more)


def household_consumption(spark: SparkSession, root: str) -> DataFrame:
    return consumption_from_lines(diary_lines(read_table(spark, root, "diary")))


def wave_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Annual household consumption per wave, written partitioned by wave."""
    out = run_folder(spark, "wave_consumption")
    write_table(household_consumption(spark, root), f"{out}/table")
    return read_written(spark, f"{out}/table").select(*CONSUMPTION_COLUMNS)


# ---------------------------------------------------------------- wages
# Weekly pay from a pay period: hours x 60, days x 6, months / 4, else as is.
PERIOD_TO_WEEK = {"Hour": 60.0, "Day": 6.0, "Month": 0.25}
# Waves where weeks per month (and months worked) were not asked.
FIXED_WEEKS = {2009: 3.72, 2011: 3.72}
FIXED_MONTHS = {2011: 9.75}


def _fixed(wave: F.Column, fixed: dict, reported: F.Column) -> F.Column:
    expr = None
    for w, v in fixed.items():
        expr = F.when(wave == w, F.lit(v)) if expr is None else expr.when(wave == w, F.lit(v))
    return expr.otherwise(reported) if expr is not None else reported


def job_annual_pay(job: str) -> F.Column:
    """Annual pay of one job, annualised with its own pay period."""
    pay = row_sum([f"{job}_cash", f"{job}_inkind"])
    period = F.col(f"{job}_period")
    expr = None
    for p, f in PERIOD_TO_WEEK.items():
        expr = F.when(period == p, F.lit(f)) if expr is None else expr.when(period == p, F.lit(f))
    factor = expr.otherwise(F.lit(1.0))
    wave = F.col("wave")
    weeks = _fixed(wave, FIXED_WEEKS, F.col(f"{job}_weeks"))
    months = _fixed(wave, FIXED_MONTHS, F.col(f"{job}_months"))
    return pay * factor * weeks * months


def wages_from_members(members: DataFrame) -> DataFrame:
    agg = members.groupBy(*KEY).agg(
        F.sum(job_annual_pay("main")).alias("wage1"), F.sum(job_annual_pay("second")).alias("wage2")
    )
    total = F.coalesce("wage1", F.lit(0.0)) + F.coalesce("wage2", F.lit(0.0))
    return agg.withColumn("wage_total", zero_to_null(total))


def annual_wages(spark: SparkSession, root: str) -> DataFrame:
    return wages_from_members(member_rows(read_table(spark, root, "members"))).select(
        "hh", "wave", "wage1", "wage2", "wage_total"
    )


# ---------------------------------------------------------------- business
def business_from_enterprises(enterprises: DataFrame) -> DataFrame:
    rev = F.when((F.col("revenue") != 99999) & (F.col("revenue") >= 0), F.col("revenue"))
    months = F.when(F.col("months").between(1, 12), F.col("months"))
    e = enterprises.withColumns({"__rev": rev, "__months": months})
    ok = F.col("__rev").isNotNull() & F.col("__months").isNotNull()
    costs = row_sum(["cost_labor", "cost_inputs", "cost_other"], when_all_null="zero")
    return e.groupBy(*KEY).agg(
        F.sum(F.when(ok, (F.col("__rev") - costs) * F.col("__months"))).alias("bs_profit"),
        F.sum(F.when(ok, F.col("__rev") * F.col("__months"))).alias("bs_revenue"),
        F.count(F.lit(1)).alias("n_enterprises"),
    )


def business_profit(spark: SparkSession, root: str) -> DataFrame:
    return business_from_enterprises(read_table(spark, root, "enterprises"))


# ---------------------------------------------------------------- other income
RENT_INTEREST_CODES = (11, 12, 13)
RENT_INTEREST_EXCLUDED_WAVES = (2009, 2010, 2011)
REMITTANCE_CODES = (42, 43)


def other_income_from_rows(rows: DataFrame) -> DataFrame:
    keep = ~(F.col("wave").isin(*RENT_INTEREST_EXCLUDED_WAVES) & F.col("source_code").isin(*RENT_INTEREST_CODES))
    r = rows.where(keep).withColumn("__amt", row_sum(["amount_cash", "amount_inkind"]))
    return r.groupBy(*KEY).agg(
        F.sum("__amt").alias("other_inc"),
        F.sum(F.when(F.col("source_code").isin(*REMITTANCE_CODES), F.col("__amt"))).alias("remittances"),
    )


def other_income_totals(spark: SparkSession, root: str) -> DataFrame:
    return other_income_from_rows(read_table(spark, root, "other_income"))


# ---------------------------------------------------------------- land rents
def rents_from_parcels(parcels: DataFrame) -> DataFrame:
    owned, other = F.col("owned") == 1, F.col("owned") == 2
    recv, paid = F.col("rent_received"), F.col("rent_paid")
    agg = parcels.groupBy(*KEY).agg(
        F.sum(F.when(owned, recv)).alias("rent_owner"),
        F.sum(F.when(other, F.coalesce(recv, F.lit(0.0)) - F.coalesce(paid, F.lit(0.0)))).alias("__other"),
        F.count_if(other & (recv.isNotNull() | paid.isNotNull())).alias("__n_other"),
    )
    agg = agg.withColumn("rent_other", F.when(F.col("__n_other") > 0, F.col("__other")))
    return agg.select(*KEY, "rent_owner", "rent_other", row_sum(["rent_owner", "rent_other"]).alias("rent_net"))


def land_rents(spark: SparkSession, root: str) -> DataFrame:
    return rents_from_parcels(read_table(spark, root, "parcels"))


def nonfarm_income(spark: SparkSession, root: str) -> DataFrame:
    """Wages, business profit, other income and land rents by full outer joins on (hh, wave)."""
    parts = [
        annual_wages(spark, root).select(*KEY, "wage_total"),
        business_profit(spark, root).select(*KEY, "bs_profit"),
        other_income_totals(spark, root).select(*KEY, "other_inc", "remittances"),
        land_rents(spark, root).select(*KEY, "rent_net"),
    ]
    table = outer_join_all(parts, KEY)
    return table.withColumn("labour_income", row_sum(["wage_total", "bs_profit"]))


def nonfarm_income_table(spark: SparkSession, root: str) -> DataFrame:
    return nonfarm_income(spark, root).select(
        "hh", "wave", "wage_total", "bs_profit", "other_inc", "remittances", "rent_net", "labour_income"
    )


# ---------------------------------------------------------------- livestock
# Sales and purchases are asked over a shorter recall for small animals and
# poultry; annualising multipliers per (wave, group).
LIVESTOCK_MULTIPLIERS = {
    (2009, "small"): 2.0,
    (2009, "poultry"): 4.0,
    (2010, "small"): 2.0,
    (2010, "poultry"): 4.0,
    (2011, "small"): 2.0,
}
LAST_VALUE_WAVE = 2010  # totals up to this wave, unit prices after


def livestock_rows(livestock: DataFrame) -> DataFrame:
    """Per herd row: wealth, revenue and purchases at median animal prices."""
    early = F.col("wave") <= LAST_VALUE_WAVE
    unit = F.when(early, F.try_divide(F.col("value_sold"), F.col("sold"))).otherwise(F.col("price_sold"))
    rows = livestock.withColumn("__unit", F.when(unit > 0, unit))
    med = exact_quantiles(rows, "__unit", [0.5], ["wave", "animal_type"]).select(
        "wave", "animal_type", F.col("value").alias("__med")
    )
    types = rows.groupBy("wave", "animal_type").agg(F.min("animal_group").alias("__group"))
    types = types.join(med, ["wave", "animal_type"], "left")
    fill = types.groupBy("wave", "__group").agg(F.avg("__med").alias("__fill"))
    types = types.join(fill, ["wave", "__group"], "left").select(
        "wave", "animal_type", F.coalesce("__med", "__fill").alias("price")
    )
    r = rows.join(F.broadcast(types), ["wave", "animal_type"], "left")  # the questionnaire lists the types
    mult = None
    for (w, g), m in LIVESTOCK_MULTIPLIERS.items():
        cond = (F.col("wave") == w) & (F.col("animal_group") == g)
        mult = F.when(cond, F.lit(m)) if mult is None else mult.when(cond, F.lit(m))
    mult = mult.otherwise(F.lit(1.0))
    return r.withColumns(
        {
            "wealth": F.col("head") * F.col("price"),
            "revenue": F.when(early, F.col("value_sold")).otherwise(F.col("sold") * F.col("price")) * mult,
            "purchases": F.when(early, F.col("value_bought")).otherwise(F.col("bought") * F.col("price_bought"))
            * mult,
        }
    )


def livestock_from_rows(livestock: DataFrame) -> DataFrame:
    r = livestock_rows(livestock)

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0.0))

    agg = r.groupBy(*KEY).agg(
        total("wealth").alias("wealth_lvstk"),
        total("revenue").alias("revenue_lvstk"),
        total("purchases").alias("purchases_lvstk"),
        total("input_cost").alias("cost_lvstk"),
    )
    return agg.withColumn(
        "profit_lvstk", F.col("revenue_lvstk") - F.col("purchases_lvstk") - F.col("cost_lvstk")
    )


def livestock_accounts(spark: SparkSession, root: str) -> DataFrame:
    return livestock_from_rows(read_table(spark, root, "livestock"))


def livestock_cost_mean_then_sum(spark: SparkSession, root: str) -> DataFrame:
    """Average repeated cost reports of one animal type, then total per household."""
    rows = read_table(spark, root, "livestock")
    per_type = rows.groupBy(*KEY, "animal_type").agg(
        F.avg("input_cost").alias("__mean"), F.count(F.lit(1)).alias("__rows")
    )
    return per_type.groupBy(*KEY).agg(
        F.sum("__mean").alias("cost_total"),
        F.count(F.lit(1)).alias("n_types"),
        F.sum("__rows").cast("long").alias("n_rows"),
    )


# ---------------------------------------------------------------- assets
# The asset roster, in questionnaire order; from 2013 items are the codes 1-16.
ASSET_ITEMS = (
    "House",
    "Other Buildings",
    "Land",
    "Furniture/Furnishings",
    "Household Appliances",
    "Television",
    "Radio/Cassette",
    "Generators",
    "Solar panel",
    "Bicycle",
    "Motor cycle",
    "Motor vehicle",
    "Boat",
    "Mobile phone",
    "Jewelry and Watches",
    "Other Assets",
)
NOT_IN_ASSETS = ("Land",)
NOT_LIQUID = ("House", "Other Buildings", "Land")


def asset_item_name(item: F.Column) -> F.Column:
    """Canonical item name from a name (any case or spacing) or a code."""
    code_map = F.create_map(*[x for i, name in enumerate(ASSET_ITEMS, 1) for x in (F.lit(str(i)), F.lit(name))])
    name_map = F.create_map(*[x for name in ASSET_ITEMS for x in (F.lit(name.lower()), F.lit(name))])
    s = squish(item)
    return F.coalesce(F.element_at(code_map, s), F.element_at(name_map, F.lower(s)))


def wealth_from_assets(assets: DataFrame) -> DataFrame:
    held = F.lower(squish("asset_yes")) == "yes"
    a = assets.withColumns({"__name": asset_item_name(F.col("item")), "__held": F.coalesce(held, F.lit(False))})
    in_assets = F.col("__held") & ~F.coalesce(F.col("__name").isin(*NOT_IN_ASSETS), F.lit(False))
    liquid = F.col("__held") & ~F.coalesce(F.col("__name").isin(*NOT_LIQUID), F.lit(False))
    value = F.coalesce(F.col("asset_value"), F.lit(0.0))
    return a.groupBy(*KEY).agg(
        F.sum(F.when(in_assets, value).otherwise(F.lit(0.0))).alias("asset_value"),
        F.sum(F.when(liquid, value).otherwise(F.lit(0.0))).alias("liquid_assets"),
        F.count_if(in_assets).alias("n_held"),
    )


def wealth_aggregate(spark: SparkSession, root: str) -> DataFrame:
    return wealth_from_assets(read_table(spark, root, "assets"))


# ---------------------------------------------------------------- demographics
ADULT_AGE = 16
HEAD_FIELDS = ("sex", "age", "writeread", "classeduc", "father_educ", "ethnic")


def demographics_from_members(members: DataFrame) -> DataFrame:
    """Household traits in one aggregation: the head is the first row with hh_member = 1."""
    is_head = F.col("hh_member") == 1
    ill = F.col("illyes") == 1
    age = F.col("age")
    agg = members.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("familysize"),
        F.min_by(F.struct(*HEAD_FIELDS), F.when(is_head, F.col("src_row"))).alias("__head"),
        F.count_if(ill).alias("n_ill"),
        F.count_if(ill & (age < ADULT_AGE)).alias("n_ill_child"),
        F.count_if(ill & (age >= ADULT_AGE)).alias("n_ill_adult"),
        F.coalesce(F.sum("illdays"), F.lit(0.0)).alias("illdays"),
    )
    def h(field: str) -> F.Column:
        return F.col(f"__head.{field}")

    return agg.select(
        *KEY,
        F.col("familysize").cast("long"),
        F.when(h("sex") == 2, 1).when(h("sex") == 1, 0).cast("int").alias("female"),
        h("age").cast("int").alias("age"),
        (h("age").cast("long") * h("age").cast("long")).alias("age_sq"),
        h("writeread").cast("int").alias("writeread"),
        h("classeduc").cast("int").alias("classeduc"),
        h("father_educ").cast("int").alias("father_educ"),
        h("ethnic").cast("int").alias("ethnic"),
        F.col("n_ill").cast("long"),
        F.col("n_ill_child").cast("long"),
        F.col("n_ill_adult").cast("long"),
        "illdays",
    )


def household_demographics(spark: SparkSession, root: str) -> DataFrame:
    return demographics_from_members(member_rows(read_table(spark, root, "members")))


# ---------------------------------------------------------------- reference SQL
# Canonical diary lines in SQL: copies once, invalid lines out, sentinels NULL.
DIARY_LINES_SQL = """
SELECT src_row, hh, wave, lower(trim(section)) AS section, item_code,
       CASE WHEN purch_home_value <> 99999 AND purch_home_value >= 0 THEN purch_home_value END AS purch_home_value,
       CASE WHEN purch_away_value <> 99999 AND purch_away_value >= 0 THEN purch_away_value END AS purch_away_value,
       CASE WHEN own_value <> 99999 AND own_value >= 0 THEN own_value END AS own_value,
       CASE WHEN gift_value <> 99999 AND gift_value >= 0 THEN gift_value END AS gift_value
FROM (SELECT DISTINCT * FROM diary)
WHERE hh IS NOT NULL AND wave IS NOT NULL
  AND lower(trim(section)) IN ('food', 'nondurable', 'durable')
"""

WAVE_CONSUMPTION_SQL = f"""
WITH l AS ({DIARY_LINES_SQL}),
a AS (
  SELECT hh, wave,
    52 * (coalesce(sum(CASE WHEN section = 'food' THEN purch_home_value END), 0)
        + coalesce(sum(CASE WHEN section = 'food' THEN purch_away_value END), 0)) AS cfood_purch,
    52 * coalesce(sum(CASE WHEN section = 'food' THEN own_value END), 0) AS cfood_own,
    52 * coalesce(sum(CASE WHEN section = 'food' THEN gift_value END), 0) AS cfood_gift,
    12 * (coalesce(sum(CASE WHEN section = 'nondurable' THEN purch_home_value END), 0)
        + coalesce(sum(CASE WHEN section = 'nondurable' THEN own_value END), 0)
        + coalesce(sum(CASE WHEN section = 'nondurable' THEN gift_value END), 0)) AS cnodur,
    coalesce(sum(CASE WHEN section = 'durable' THEN purch_home_value END), 0)
      + coalesce(sum(CASE WHEN section = 'durable' THEN own_value END), 0)
      + coalesce(sum(CASE WHEN section = 'durable' THEN gift_value END), 0) AS cdur,
    52 * coalesce(sum(CASE WHEN section = 'food' AND item_code BETWEEN 117 AND 125 THEN own_value END), 0)
      AS c_animal_own,
    12 * coalesce(sum(CASE WHEN section = 'nondurable' THEN gift_value END), 0) AS ngift,
    12 * coalesce(sum(CASE WHEN section = 'nondurable' THEN own_value END), 0) AS nown
  FROM l GROUP BY hh, wave)
SELECT hh, wave, cfood_purch, cfood_own, cfood_gift, cfood_purch + cfood_own + cfood_gift AS cfood,
  cnodur, cdur, c_animal_own, cfood_purch + cfood_own + cfood_gift + cnodur AS ctotal,
  cfood_purch + cfood_own + cfood_gift + cnodur + cdur AS ctotal_dur, cfood_gift + ngift AS ctotal_gift,
  cfood_own + nown AS ctotal_own, cfood_purch + cfood_own + cnodur - ngift AS ctotal_nogift
FROM a
"""

ANNUAL_WAGES_SQL = """
WITH m AS (
  SELECT hh, wave,
    CASE WHEN lower(trim(main_period)) IN ('hour', 'day', 'week', 'month')
         THEN lower(trim(main_period)) WHEN main_period IS NOT NULL THEN 'other' END AS p1,
    CASE WHEN lower(trim(second_period)) IN ('hour', 'day', 'week', 'month')
         THEN lower(trim(second_period)) WHEN second_period IS NOT NULL THEN 'other' END AS p2,
    CASE WHEN main_cash >= 0 THEN main_cash END AS c1, CASE WHEN main_inkind >= 0 THEN main_inkind END AS k1,
    CASE WHEN second_cash >= 0 THEN second_cash END AS c2, CASE WHEN second_inkind >= 0 THEN second_inkind END AS k2,
    CASE WHEN wave IN (2009, 2011) THEN 3.72 WHEN main_weeks BETWEEN 0 AND 5 THEN main_weeks END AS w1,
    CASE WHEN wave IN (2009, 2011) THEN 3.72 WHEN second_weeks BETWEEN 0 AND 5 THEN second_weeks END AS w2,
    CASE WHEN wave = 2011 THEN 9.75 WHEN main_months BETWEEN 1 AND 12 THEN main_months END AS mo1,
    CASE WHEN wave = 2011 THEN 9.75 WHEN second_months BETWEEN 1 AND 12 THEN second_months END AS mo2
  FROM members),
j AS (
  SELECT hh, wave,
    CASE WHEN c1 IS NULL AND k1 IS NULL THEN NULL ELSE coalesce(c1, 0) + coalesce(k1, 0) END
      * CASE p1 WHEN 'hour' THEN 60 WHEN 'day' THEN 6 WHEN 'month' THEN 0.25 ELSE 1 END * w1 * mo1 AS a1,
    CASE WHEN c2 IS NULL AND k2 IS NULL THEN NULL ELSE coalesce(c2, 0) + coalesce(k2, 0) END
      * CASE p2 WHEN 'hour' THEN 60 WHEN 'day' THEN 6 WHEN 'month' THEN 0.25 ELSE 1 END * w2 * mo2 AS a2
  FROM m)
SELECT hh, wave, sum(a1) AS wage1, sum(a2) AS wage2,
  nullif(coalesce(sum(a1), 0) + coalesce(sum(a2), 0), 0) AS wage_total
FROM j GROUP BY hh, wave
"""

HOUSEHOLD_DEMOGRAPHICS_SQL = """
WITH m AS (
  SELECT *, CASE WHEN writeread = 1 THEN 1 WHEN writeread = 2 THEN 0 END AS wr,
    CASE WHEN illyes = 1 THEN 1 WHEN illyes = 2 THEN 0 END AS ill,
    CASE WHEN classeduc <> 99 THEN classeduc END AS ce,
    CASE WHEN father_educ NOT IN (98, 99) THEN father_educ END AS fe
  FROM members),
h AS (
  SELECT hh, wave, sex, age, wr, ce, fe, ethnic,
    row_number() OVER (PARTITION BY hh, wave ORDER BY src_row) AS rn
  FROM m WHERE hh_member = 1),
g AS (
  SELECT hh, wave, count(*) AS familysize, count(*) FILTER (WHERE ill = 1) AS n_ill,
    count(*) FILTER (WHERE ill = 1 AND age < 16) AS n_ill_child,
    count(*) FILTER (WHERE ill = 1 AND age >= 16) AS n_ill_adult,
    coalesce(sum(illdays), 0) AS illdays
  FROM m GROUP BY hh, wave)
SELECT g.hh, g.wave, familysize, CASE WHEN h.sex = 2 THEN 1 WHEN h.sex = 1 THEN 0 END AS female,
  h.age, CAST(h.age AS BIGINT) * h.age AS age_sq, h.wr AS writeread, h.ce AS classeduc,
  h.fe AS father_educ, h.ethnic, n_ill, n_ill_child, n_ill_adult, illdays
FROM g LEFT JOIN h ON g.hh = h.hh AND g.wave = h.wave AND h.rn = 1
"""

LIVESTOCK_ACCOUNTS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN (CASE WHEN wave <= 2010 THEN value_sold / nullif(sold, 0) ELSE price_sold END) > 0
                 THEN (CASE WHEN wave <= 2010 THEN value_sold / nullif(sold, 0) ELSE price_sold END) END AS unit
  FROM livestock),
t AS (SELECT wave, animal_type, min(animal_group) AS grp, median(unit) AS med FROM r GROUP BY wave, animal_type),
f AS (SELECT wave, grp, avg(med) AS fill FROM t GROUP BY wave, grp),
p AS (SELECT t.wave, t.animal_type, coalesce(t.med, f.fill) AS price FROM t JOIN f ON t.wave = f.wave AND t.grp = f.grp),
x AS (
  SELECT r.hh, r.wave, r.head * p.price AS wealth,
    (CASE WHEN r.wave <= 2010 THEN r.value_sold ELSE r.sold * p.price END) * m.k AS revenue,
    (CASE WHEN r.wave <= 2010 THEN r.value_bought ELSE r.bought * r.price_bought END) * m.k AS purchases,
    r.input_cost
  FROM r JOIN p ON r.wave = p.wave AND r.animal_type = p.animal_type,
  LATERAL (SELECT CASE WHEN r.wave IN (2009, 2010) AND r.animal_group = 'small' THEN 2
                       WHEN r.wave IN (2009, 2010) AND r.animal_group = 'poultry' THEN 4
                       WHEN r.wave = 2011 AND r.animal_group = 'small' THEN 2 ELSE 1 END AS k) m)
SELECT hh, wave, coalesce(sum(wealth), 0) AS wealth_lvstk, coalesce(sum(revenue), 0) AS revenue_lvstk,
  coalesce(sum(purchases), 0) AS purchases_lvstk, coalesce(sum(input_cost), 0) AS cost_lvstk,
  coalesce(sum(revenue), 0) - coalesce(sum(purchases), 0) - coalesce(sum(input_cost), 0) AS profit_lvstk
FROM x GROUP BY hh, wave
"""

WEALTH_AGGREGATE_SQL = """
WITH n AS (
  SELECT hh, wave, asset_value, lower(trim(asset_yes)) = 'yes' AS held,
    CASE trim(item) WHEN '1' THEN 'house' WHEN '2' THEN 'other buildings' WHEN '3' THEN 'land'
      ELSE lower(trim(item)) END AS name
  FROM assets)
SELECT hh, wave,
  coalesce(sum(CASE WHEN held AND name <> 'land' THEN coalesce(asset_value, 0) ELSE 0 END), 0) AS asset_value,
  coalesce(sum(CASE WHEN held AND name NOT IN ('house', 'other buildings', 'land')
                    THEN coalesce(asset_value, 0) ELSE 0 END), 0) AS liquid_assets,
  count(*) FILTER (WHERE held AND name <> 'land') AS n_held
FROM n GROUP BY hh, wave
"""
