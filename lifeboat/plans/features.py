"""Feature tables for the classifiers, fitted on labelled rows and applied to both tables.

Each recipe has a ``fit_*`` step that collects model-sized statistics from the
distinct labelled rows (medians, modes, moments, frozen vocabularies) and an
``apply_*`` step that is a projection over any rows, so labelled and scoring
rows always get one schema. The public jobs return one row per distinct
``passenger_id`` of both tables with ``split`` 'train' or 'score'.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bins import right_closed_code, right_closed_label, round_half_up
from ..functions.text import (extract_title, five_group_title, name_code, norm_port, norm_sex,
                              normalise_title, ticket_group, ticket_initial, title_between)
from ..operators import encode, impute
from ..operators.profile import first_by_count
from ..operators.quantiles import exact_median, exact_quantiles
from ..session import scratch_path
from ..sources.passengers import TRAIN, both_tables, labelled, nan_to_null, read_table, scoring

# Fixed right-closed edges and labels.
ORDINAL_AGE_EDGES = [16, 32, 48, 64]
ORDINAL_FARE_EDGES = [7.91, 14.454, 31]
PORT_CODES = {"S": 0, "C": 1, "Q": 2}
BAND_AGE_EDGES = [11, 18, 22, 27, 33, 40, 66]
BAND_AGE_LABELS = ["Children", "Teens", "Youngsters", "Young Adults", "Adults", "Middle Age",
                   "Senior", "Retired"]
BAND_FARE_EDGES = [7.91, 14.454, 31, 99, 250]
BAND_FARE_LABELS = ["Extremely Low", "Very Low", "Low", "High", "Very High", "Extremely High"]
FIVE_TITLE_LEVELS = ["Master", "Miss", "Mr", "Mrs", "Others"]

ORDINAL_FEATURES = ["pclass", "sex", "age", "fare", "embarked", "title", "is_alone", "age_class"]
KEYS = ["passenger_id", "split", "survived"]


def normalised_rows(rows: DataFrame) -> DataFrame:
    """Passenger rows with NaN as null and normalised sex (``sex_n``) and port (``port``)."""
    port = norm_port("embarked")
    return (rows.withColumn("age", nan_to_null("age")).withColumn("fare", nan_to_null("fare"))
            .withColumn("sex_n", norm_sex("sex"))
            .withColumn("port", F.when(port != "", port)))


def _rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised rows of both tables."""
    return normalised_rows(both_tables(spark, root))


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def _fit_frame(rows: DataFrame) -> DataFrame:
    """Distinct labelled rows kept for the several statistics passes of a fit."""
    return _train(rows).persist()


def age_median(train: DataFrame) -> float | None:
    """Interpolated median of known ages.

    Ages take a few hundred distinct values, so Spark's exact median (one
    count per distinct value) is a single cheap pass; continuous columns such
    as fares use :func:`exact_quantiles` instead.
    """
    return train.agg(F.median("age")).first()[0]


# --------------------------------------------------------------------------- ordinal features

@dataclass
class OrdinalStats:
    age_medians: DataFrame
    global_age_median: float | None
    port_mode: str | None
    fare_median: float | None


def fit_ordinal(train: DataFrame) -> OrdinalStats:
    """Fitted statistics; a cached ``train`` is released once they are collected."""
    medians = impute.group_medians(train, "age", ["sex_n", "pclass"]).cache()
    medians.count()
    stats = OrdinalStats(
        age_medians=medians,
        global_age_median=age_median(train),
        port_mode=first_by_count(train, F.col("port")).first()["value"],
        fare_median=exact_median(train, "fare"),
    )
    if train.is_cached:
        train.unpersist()
    return stats


def ordinal_age(rows: DataFrame, stats: OrdinalStats) -> DataFrame:
    """Add ``age_int``: known age, else the rounded group (or global) median, truncated."""
    filled = impute.fill_by_group(rows, "age", stats.age_medians, ["sex_n", "pclass"],
                                  stats.global_age_median)
    guess = F.when(F.col("_source") == "known", F.col("_filled")).otherwise(
        round_half_up(F.col("_filled"), 0.5))
    return filled.withColumn("age_int", guess.cast("int")).drop("_filled", "_source")


def ordinal_inputs(rows: DataFrame) -> DataFrame:
    """What the ordinal features take from each normalised row: short values instead of names."""
    return rows.select(
        "passenger_id", "split", "survived", "pclass", "sex_n", "port", "age", "fare",
        name_code("name").alias("title"),
        F.when(F.col("sibsp") + F.col("parch") == 0, 1).otherwise(0).alias("is_alone"))


def ordinal_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct :func:`ordinal_inputs` of both tables.

    Rows are cut down before repeated loads are dropped. These are copies, so the text columns can
    be keys too, which lets Spark drop them by hashing instead of sorting.
    """
    train = read_table(spark, root, TRAIN).withColumn("split", F.lit("train"))
    score = scoring(spark, root).withColumn("survived", F.lit(None).cast("int")).withColumn("split", F.lit("score"))
    return (ordinal_inputs(normalised_rows(train)).dropDuplicates(["passenger_id", "split", "sex_n", "port"])
            .unionByName(ordinal_inputs(normalised_rows(score))))


def ordinal_table(spark: SparkSession, root: str) -> DataFrame:
    """The ordinal features of both tables, fitted on the labelled rows; the tables are read once."""
    rows = ordinal_rows(spark, root).persist()
    return _ordinal_codes(rows, fit_ordinal(_train(rows)))


def apply_ordinal(rows: DataFrame, stats: OrdinalStats) -> DataFrame:
    return _ordinal_codes(ordinal_inputs(rows), stats)


def _ordinal_codes(inputs: DataFrame, stats: OrdinalStats) -> DataFrame:
    aged = ordinal_age(inputs, stats)
    age = right_closed_code(F.col("age_int"), ORDINAL_AGE_EDGES)
    fare = right_closed_code(F.coalesce(F.col("fare"), F.lit(stats.fare_median)),
                             ORDINAL_FARE_EDGES)
    port = F.coalesce(F.col("port"), F.lit(stats.port_mode))
    return aged.select(
        "passenger_id", "split", "survived", "pclass",
        F.when(F.col("sex_n") == "female", 1).otherwise(0).alias("sex"),
        age.cast("int").alias("age"), fare.cast("int").alias("fare"),
        encode.map_codes(port, PORT_CODES).cast("int").alias("embarked"), "title", "is_alone",
        (age * F.col("pclass")).cast("int").alias("age_class"),
    )


def ordinal_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Eight small-integer features per passenger of both tables.

    The features are written as ``ordinal_features`` below ``out_dir``, with a folder for the
    labelled and one for the scoring passengers (``split=train`` and ``split=score``).
    """
    path = f"{out_dir or scratch_path(spark, 'ordinal-features')}/ordinal_features"
    features = ordinal_table(spark, root)
    features.write.partitionBy("split").parquet(path)
    return spark.read.parquet(path).select(*features.columns)


_PREP_SQL = r"""
WITH t AS (
  SELECT * FROM train_passengers
  QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at) = 1
), u AS (
  SELECT passenger_id, 'train' AS split, survived, pclass, name, sex, age, sibsp, parch, ticket,
         fare, cabin, embarked FROM t
  UNION ALL
  SELECT passenger_id, 'score', NULL::INTEGER, pclass, name, sex, age, sibsp, parch, ticket,
         fare, cabin, embarked FROM score_passengers
), r AS (
  SELECT * REPLACE (CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
                    CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare),
         lower(trim(sex)) AS sex_n, nullif(upper(trim(embarked)), '') AS port
  FROM u
), tr AS (SELECT * FROM r WHERE split = 'train')
"""

ORDINAL_FEATURES_SQL = _PREP_SQL + r"""
, med AS (SELECT sex_n, pclass, quantile_cont(age, 0.5) AS m FROM tr
          WHERE age IS NOT NULL GROUP BY 1, 2),
g AS (SELECT quantile_cont(age, 0.5) AS gm, quantile_cont(fare, 0.5) AS fm FROM tr),
pc AS (SELECT port, count(*) AS n FROM tr WHERE port IS NOT NULL GROUP BY 1),
pm AS (SELECT arg_min(port, (-n, port)) AS mode FROM pc),
a AS (
  SELECT r.*, trunc(CASE WHEN age IS NOT NULL THEN age
                         ELSE floor(coalesce(med.m, g.gm) / 0.5 + 0.5) * 0.5 END)::INTEGER AS ai,
         coalesce(fare, g.fm) AS ff, coalesce(port, pm.mode) AS pp,
         nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') AS raw_title
  FROM r LEFT JOIN med USING (sex_n, pclass) CROSS JOIN g CROSS JOIN pm
), b AS (
  SELECT *, CASE WHEN ai <= 16 THEN 0 WHEN ai <= 32 THEN 1 WHEN ai <= 48 THEN 2
                 WHEN ai <= 64 THEN 3 ELSE 4 END AS age_band,
         CASE WHEN raw_title IN ('Lady','Countess','Capt','Col','Don','Dr','Major','Rev','Sir',
                                 'Jonkheer','Dona') THEN 'Rare'
              WHEN raw_title IN ('Mlle','Ms') THEN 'Miss'
              WHEN raw_title = 'Mme' THEN 'Mrs' ELSE raw_title END AS tg
  FROM a
)
SELECT passenger_id, split, survived, pclass,
       CASE WHEN sex_n = 'female' THEN 1 ELSE 0 END AS sex,
       age_band::INTEGER AS age,
       CASE WHEN ff <= 7.91 THEN 0 WHEN ff <= 14.454 THEN 1 WHEN ff <= 31 THEN 2
            ELSE 3 END::INTEGER AS fare,
       CASE pp WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END::INTEGER AS embarked,
       CASE tg WHEN 'Mr' THEN 1 WHEN 'Miss' THEN 2 WHEN 'Mrs' THEN 3 WHEN 'Master' THEN 4
               WHEN 'Rare' THEN 5 ELSE 0 END::INTEGER AS title,
       CASE WHEN sibsp + parch = 0 THEN 1 ELSE 0 END AS is_alone,
       (age_band * pclass)::INTEGER AS age_class
FROM b
"""


def age_band_survival(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate in five equal-width bands of the filled, truncated age."""
    rows = _rows(spark, root)
    train = _fit_frame(rows)
    aged = ordinal_age(train, fit_ordinal(train)).select("age_int", "survived")
    bounds = aged.agg(F.min("age_int").alias("lo"), F.max("age_int").alias("hi")).first()
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    w = (hi - lo) / 5
    edges = [lo - (hi - lo) / 1000] + [lo + k * w for k in range(1, 6)]
    band = right_closed_code(F.col("age_int"), edges[1:5], first_code=1)
    lows = F.array(*[F.lit(e) for e in edges[:5]])
    highs = F.array(*[F.lit(e) for e in edges[1:]])
    return (aged.withColumn("band", band.cast("int")).groupBy("band")
            .agg(F.count(F.lit(1)).cast("long").alias("passengers"),
                 F.avg(F.col("survived").cast("double")).alias("survival_rate"))
            .select("band", F.element_at(lows, F.col("band")).alias("band_lo"),
                    F.element_at(highs, F.col("band")).alias("band_hi"),
                    "passengers", "survival_rate"))


AGE_BAND_SURVIVAL_SQL = _PREP_SQL + r"""
, med AS (SELECT sex_n, pclass, quantile_cont(age, 0.5) AS m FROM tr
          WHERE age IS NOT NULL GROUP BY 1, 2),
g AS (SELECT quantile_cont(age, 0.5) AS gm FROM tr),
a AS (SELECT survived, trunc(CASE WHEN age IS NOT NULL THEN age
                       ELSE floor(coalesce(med.m, g.gm) / 0.5 + 0.5) * 0.5 END)::INTEGER AS ai
      FROM tr LEFT JOIN med USING (sex_n, pclass) CROSS JOIN g),
e AS (SELECT min(ai)::DOUBLE AS lo, max(ai)::DOUBLE AS hi FROM a),
k AS (SELECT a.survived, e.lo, e.hi, (e.hi - e.lo) / 5 AS w, ai,
             CASE WHEN ai <= e.lo + 1 * ((e.hi - e.lo) / 5) THEN 1
                  WHEN ai <= e.lo + 2 * ((e.hi - e.lo) / 5) THEN 2
                  WHEN ai <= e.lo + 3 * ((e.hi - e.lo) / 5) THEN 3
                  WHEN ai <= e.lo + 4 * ((e.hi - e.lo) / 5) THEN 4 ELSE 5 END AS band
      FROM a CROSS JOIN e)
SELECT band::INTEGER AS band,
       (CASE WHEN band = 1 THEN lo - (hi - lo) / 1000 ELSE lo + (band - 1) * w END)::DOUBLE
         AS band_lo,
       (lo + band * w)::DOUBLE AS band_hi,
       count(*)::BIGINT AS passengers, avg(survived)::DOUBLE AS survival_rate
FROM k GROUP BY band, lo, hi, w
"""


def fare_quartile_survival(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate in fare quartiles of the median-filled fare; repeated edges merged."""
    train = _train(_rows(spark, root))
    median = exact_median(train, "fare")
    filled = train.select(F.coalesce(F.col("fare"), F.lit(median)).alias("fare"), "survived")
    qs = exact_quantiles(filled, "fare", [0.0, 0.25, 0.5, 0.75, 1.0])
    edges = []
    for q in qs:
        if not edges or q != edges[-1]:
            edges.append(q)
    if len(edges) == 1:
        edges = [edges[0], edges[0]]
    band = right_closed_code(F.col("fare"), edges[1:-1], first_code=1)
    lows = F.array(*[F.lit(e) for e in edges[:-1]])
    highs = F.array(*[F.lit(e) for e in edges[1:]])
    return (filled.withColumn("band", band.cast("int")).groupBy("band")
            .agg(F.count(F.lit(1)).cast("long").alias("passengers"),
                 F.avg(F.col("survived").cast("double")).alias("survival_rate"))
            .select("band", F.element_at(lows, F.col("band")).alias("band_lo"),
                    F.element_at(highs, F.col("band")).alias("band_hi"),
                    "passengers", "survival_rate"))


FARE_QUARTILE_SURVIVAL_SQL = _PREP_SQL + r"""
, f AS (SELECT survived, coalesce(fare, (SELECT quantile_cont(fare, 0.5) FROM tr)) AS fare FROM tr),
q AS (SELECT quantile_cont(fare, [0.0, 0.25, 0.5, 0.75, 1.0]) AS e FROM f),
dq AS (SELECT list_distinct(e) AS raw FROM q),
e AS (SELECT list_sort(raw) AS e FROM dq),
b AS (SELECT f.survived, f.fare, e.e,
             CASE WHEN len(e.e) = 1 THEN 1
                  ELSE coalesce(list_position(list_transform(e.e[2:], lambda x: f.fare <= x), true),
                                len(e.e) - 1) END AS band
      FROM f CROSS JOIN e)
SELECT band::INTEGER AS band, e[band]::DOUBLE AS band_lo,
       (CASE WHEN len(e) = 1 THEN e[1] ELSE e[band + 1] END)::DOUBLE AS band_hi,
       count(*)::BIGINT AS passengers, avg(survived)::DOUBLE AS survival_rate
FROM b GROUP BY band, e
"""


# --------------------------------------------------------------------------- single-column fills

def hierarchical_age_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing ages from the median of (sibsp, parch, pclass), else the overall median."""
    rows = _rows(spark, root)
    train = _fit_frame(rows)
    medians = impute.group_medians(train, "age", ["sibsp", "parch", "pclass"])
    filled = impute.fill_by_group(rows, "age", medians, ["sibsp", "parch", "pclass"],
                                  age_median(train))
    return filled.select("passenger_id", "split", F.col("_filled").alias("age"),
                         F.col("_source").alias("source"))


HIERARCHICAL_AGE_FILL_SQL = _PREP_SQL + r"""
, med AS (SELECT sibsp, parch, pclass, quantile_cont(age, 0.5) AS m FROM tr
          WHERE age IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT quantile_cont(age, 0.5) AS gm FROM tr)
SELECT passenger_id, split, coalesce(age, med.m, g.gm)::DOUBLE AS age,
       CASE WHEN age IS NOT NULL THEN 'known' WHEN med.m IS NOT NULL THEN 'group'
            ELSE 'global' END AS source
FROM r LEFT JOIN med USING (sibsp, parch, pclass) CROSS JOIN g
"""


def _donor_fare(train: DataFrame) -> float | None:
    donors = train.where((ticket_initial("ticket") == "3") & (F.col("pclass") == 3)
                         & (F.col("port") == "S"))
    median = exact_median(donors, "fare")
    if median is not None:
        return median
    return train.agg(F.avg("fare")).first()[0]


def fare_donor_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing fares from the median of third-class port-S '3' tickets, else the mean fare."""
    rows = _rows(spark, root)
    value = _donor_fare(_train(rows))
    return rows.select("passenger_id", "split",
                       F.coalesce(F.col("fare"), F.lit(value).cast("double")).alias("fare"),
                       F.col("fare").isNull().alias("filled"))


FARE_DONOR_FILL_SQL = _PREP_SQL + r"""
, dn AS (SELECT quantile_cont(fare, 0.5) AS dm FROM tr
         WHERE left(trim(ticket), 1) = '3' AND pclass = 3 AND port = 'S' AND fare IS NOT NULL),
g AS (SELECT avg(fare) AS mf FROM tr)
SELECT passenger_id, split, coalesce(fare, dn.dm, g.mf)::DOUBLE AS fare, fare IS NULL AS filled
FROM r CROSS JOIN dn CROSS JOIN g
"""


def _quintile_edges(train_fares: DataFrame) -> list[float]:
    return exact_quantiles(train_fares, "fare", [0.0, 0.2, 0.4, 0.6, 0.8, 1.0])


def fare_quintile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Fare bins 1-5 on quintile edges of the filled labelled fares."""
    rows = _rows(spark, root)
    value = _donor_fare(_train(rows))
    filled = rows.withColumn("fare", F.coalesce(F.col("fare"), F.lit(value).cast("double")))
    edges = _quintile_edges(_train(filled))
    return filled.select("passenger_id", "split",
                         right_closed_code(F.col("fare"), edges[1:5], first_code=1)
                         .cast("int").alias("fare_bin"))


FARE_QUINTILE_BINS_SQL = _PREP_SQL + r"""
, dn AS (SELECT quantile_cont(fare, 0.5) AS dm FROM tr
         WHERE left(trim(ticket), 1) = '3' AND pclass = 3 AND port = 'S' AND fare IS NOT NULL),
g AS (SELECT avg(fare) AS mf FROM tr),
f AS (SELECT r.passenger_id, r.split, coalesce(fare, dn.dm, g.mf) AS fare
      FROM r CROSS JOIN dn CROSS JOIN g),
q AS (SELECT quantile_cont(fare, [0.2, 0.4, 0.6, 0.8]) AS e FROM f WHERE split = 'train')
SELECT passenger_id, split,
       CASE WHEN fare <= e[1] THEN 1 WHEN fare <= e[2] THEN 2 WHEN fare <= e[3] THEN 3
            WHEN fare <= e[4] THEN 4 ELSE 5 END::INTEGER AS fare_bin
FROM f CROSS JOIN q
"""


def ticket_initial_groups(spark: SparkSession, root: str) -> DataFrame:
    """First ticket character, with rare initials merged into group '4'."""
    rows = both_tables(spark, root, ["ticket"])
    return rows.select("passenger_id", "split", ticket_initial("ticket").alias("initial"),
                       ticket_group(ticket_initial("ticket")).alias("ticket_group"))


TICKET_INITIAL_GROUPS_SQL = _PREP_SQL + r"""
, i AS (SELECT passenger_id, split, CASE WHEN length(trim(ticket)) > 0
                                         THEN left(trim(ticket), 1) END AS initial FROM r)
SELECT passenger_id, split, initial,
       CASE WHEN initial IN ('A','W','F','L','5','6','7','8','9') THEN '4' ELSE initial END
         AS ticket_group
FROM i
"""


def title_groups_five(spark: SparkSession, root: str) -> DataFrame:
    """Title between comma and period, regrouped into five groups."""
    rows = both_tables(spark, root, ["name"])
    raw = title_between("name")
    return rows.select("passenger_id", "split", raw.alias("raw_title"),
                       five_group_title(raw).alias("title_group"))


TITLE_GROUPS_FIVE_SQL = _PREP_SQL + r"""
, tt AS (SELECT passenger_id, split,
               CASE WHEN strpos(name, ',') > 0
                    THEN trim(split_part(substr(name, strpos(name, ',') + 1), '.', 1)) END
                 AS raw_title FROM r),
m AS (SELECT *, CASE WHEN raw_title = 'Mlle' THEN 'Miss'
                     WHEN raw_title IN ('Mme', 'Lady', 'Ms') THEN 'Mrs'
                     ELSE raw_title END AS g FROM tt)
SELECT passenger_id, split, raw_title,
       CASE WHEN g IN ('Master', 'Miss', 'Mr', 'Mrs') THEN g ELSE 'Others' END AS title_group
FROM m
"""


def labelled_bands(spark: SparkSession, root: str) -> DataFrame:
    """Named age and fare bands and class labels."""
    rows = _rows(spark, root)
    fare = F.coalesce(F.col("fare"), F.lit(0.0)).cast("int")
    return rows.select(
        "passenger_id", "split",
        right_closed_label(F.col("age").cast("int"), BAND_AGE_EDGES, BAND_AGE_LABELS)
        .alias("age_band"),
        right_closed_label(fare, BAND_FARE_EDGES, BAND_FARE_LABELS).alias("fare_band"),
        F.concat(F.lit("Class"), F.col("pclass").cast("string")).alias("class_label"))


LABELLED_BANDS_SQL = _PREP_SQL + r"""
, b AS (SELECT passenger_id, split, trunc(age)::INTEGER AS a,
               trunc(coalesce(fare, 0))::INTEGER AS f, pclass FROM r)
SELECT passenger_id, split,
       CASE WHEN a IS NULL THEN NULL WHEN a <= 11 THEN 'Children' WHEN a <= 18 THEN 'Teens'
            WHEN a <= 22 THEN 'Youngsters' WHEN a <= 27 THEN 'Young Adults'
            WHEN a <= 33 THEN 'Adults' WHEN a <= 40 THEN 'Middle Age' WHEN a <= 66 THEN 'Senior'
            ELSE 'Retired' END AS age_band,
       CASE WHEN f <= 7.91 THEN 'Extremely Low' WHEN f <= 14.454 THEN 'Very Low'
            WHEN f <= 31 THEN 'Low' WHEN f <= 99 THEN 'High' WHEN f <= 250 THEN 'Very High'
            ELSE 'Extremely High' END AS fare_band,
       'Class' || pclass::VARCHAR AS class_label
FROM b
"""

STANDARDIZED_COLUMNS = ["age", "sibsp", "parch", "fare"]


def standardized_numerics(spark: SparkSession, root: str) -> DataFrame:
    """z-scores of age, sibsp, parch and fare with labelled moments."""
    rows = _rows(spark, root)
    moments = encode.fit_moments(_train(rows), STANDARDIZED_COLUMNS, population=True)
    return rows.select("passenger_id", "split", *[
        encode.standardized(F.col(c), *moments[c]).alias(f"{c}_z") for c in STANDARDIZED_COLUMNS])


STANDARDIZED_NUMERICS_SQL = _PREP_SQL + r"""
, m AS (SELECT avg(age) AS ma, stddev_pop(age) AS sa, avg(sibsp) AS ms, stddev_pop(sibsp) AS ss,
               avg(parch) AS mp, stddev_pop(parch) AS sp, avg(fare) AS mf,
               stddev_pop(fare) AS sf FROM tr)
SELECT passenger_id, split,
       (CASE WHEN sa = 0 THEN age - ma ELSE (age - ma) / sa END)::DOUBLE AS age_z,
       (CASE WHEN ss = 0 THEN sibsp - ms ELSE (sibsp - ms) / ss END)::DOUBLE AS sibsp_z,
       (CASE WHEN sp = 0 THEN parch - mp ELSE (parch - mp) / sp END)::DOUBLE AS parch_z,
       (CASE WHEN sf = 0 THEN fare - mf ELSE (fare - mf) / sf END)::DOUBLE AS fare_z
FROM r CROSS JOIN m
"""


def one_hot_levels(spark: SparkSession, root: str) -> DataFrame:
    """Long-format one-hot indicators for class, sex and port with labelled vocabularies."""
    rows = _rows(spark, root)
    train = _fit_frame(rows)
    values = {"pclass": F.col("pclass").cast("string"), "sex": F.col("sex_n"),
              "embarked": norm_port("embarked")}
    pairs = []
    for feature, expr in values.items():
        for level in encode.vocabulary(train, expr):
            pairs.append(F.struct(F.lit(feature).alias("feature"), F.lit(level).alias("level"),
                                  F.coalesce((expr == F.lit(level)).cast("int"), F.lit(0))
                                  .alias("indicator")))
    return rows.select("passenger_id", "split", F.explode(F.array(*pairs)).alias("_o")).select(
        "passenger_id", "split", "_o.*")


ONE_HOT_LEVELS_SQL = _PREP_SQL + r"""
, v AS (SELECT passenger_id, split, 'pclass' AS feature, pclass::VARCHAR AS value FROM r
        UNION ALL SELECT passenger_id, split, 'sex', sex_n FROM r
        UNION ALL SELECT passenger_id, split, 'embarked', upper(trim(embarked)) FROM r),
lv AS (SELECT DISTINCT v.feature, v.value AS level FROM v WHERE split = 'train' AND value IS NOT NULL),
ids AS (SELECT DISTINCT passenger_id, split FROM r)
SELECT ids.passenger_id, ids.split, lv.feature, lv.level,
       (CASE WHEN v.value = lv.level THEN 1 ELSE 0 END)::INTEGER AS indicator
FROM ids CROSS JOIN lv
JOIN v ON v.passenger_id = ids.passenger_id AND v.feature = lv.feature
"""


def _random_age(rows: DataFrame, train: DataFrame, seed: int) -> DataFrame:
    m = train.agg(F.avg("age").alias("m"), F.stddev_samp("age").alias("s")).first()
    lo, hi = int(m["m"] - m["s"]), int(m["m"] + m["s"])
    draw = impute.hashed_integer(seed, "passenger_id", lo, hi)
    return (rows.withColumn("age_filled", F.col("age").isNull())
            .withColumn("age_int", F.when(F.col("age").isNotNull(), F.col("age").cast("int"))
                        .otherwise(draw)))


def random_age_fill(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Missing ages as hashed whole numbers in [trunc(m - s), trunc(m + s))."""
    rows = _rows(spark, root)
    return _random_age(rows, _train(rows), seed).select(
        "passenger_id", "split", F.col("age_int").alias("age"), F.col("age_filled").alias("filled"))


RANDOM_AGE_FILL_SQL = _PREP_SQL + r"""
, m AS (SELECT trunc(avg(age) - stddev_samp(age))::BIGINT AS lo,
               trunc(avg(age) + stddev_samp(age))::BIGINT AS hi FROM tr)
SELECT passenger_id, split,
       (CASE WHEN age IS NOT NULL THEN trunc(age)
             WHEN hi <= lo THEN lo
             ELSE lo + (('0x' || substr(md5('0:' || passenger_id::VARCHAR), 1, 8))::BIGINT
                        % (hi - lo)) END)::INTEGER AS age,
       age IS NULL AS filled
FROM r CROSS JOIN m
"""


def minimal_numeric_features(spark: SparkSession, root: str) -> DataFrame:
    """Sex (male 1), min-max scaled mean-filled age, family counts and one-hot class."""
    rows = _rows(spark, root)
    train = _fit_frame(rows)
    means = train.agg(*[F.avg(c).alias(c) for c in ("age", "sibsp", "parch")]).first()
    filled = rows.select(
        "passenger_id", "split", "survived", "pclass", "sex_n",
        *[F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(c)
          for c in ("age", "sibsp", "parch")])
    lo, hi = encode.fit_range(_train(filled), F.col("age"))
    return filled.select(
        "passenger_id", "split", "survived",
        F.when(F.col("sex_n") == "male", 1).otherwise(0).alias("sex"),
        encode.min_max_scaled(F.col("age"), lo, hi).alias("age"), "sibsp", "parch",
        *[(F.col("pclass") == k).cast("int").alias(f"pclass_{k}") for k in (1, 2, 3)])


MINIMAL_NUMERIC_FEATURES_SQL = _PREP_SQL + r"""
, m AS (SELECT avg(age) AS ma, avg(sibsp) AS ms, avg(parch) AS mp FROM tr),
f AS (SELECT r.*, coalesce(age, ma) AS af, coalesce(sibsp::DOUBLE, ms) AS sf,
             coalesce(parch::DOUBLE, mp) AS pf FROM r CROSS JOIN m),
b AS (SELECT min(af) AS lo, max(af) AS hi FROM f WHERE split = 'train')
SELECT passenger_id, split, survived,
       CASE WHEN sex_n = 'male' THEN 1 ELSE 0 END AS sex,
       (CASE WHEN hi = lo THEN 0.0 ELSE (af - lo) / (hi - lo) END)::DOUBLE AS age,
       sf::DOUBLE AS sibsp, pf::DOUBLE AS parch,
       (pclass = 1)::INTEGER AS pclass_1, (pclass = 2)::INTEGER AS pclass_2,
       (pclass = 3)::INTEGER AS pclass_3
FROM f CROSS JOIN b
"""


# --------------------------------------------------------------------------- wide recipes

@dataclass
class FeatureTable:
    """A feature frame with its feature column names; keys are passenger_id, split, survived."""
    frame: DataFrame
    features: list[str] = field(default_factory=list)

    def train(self) -> DataFrame:
        return self.frame.where(F.col("split") == "train")

    def score(self) -> DataFrame:
        return self.frame.where(F.col("split") == "score")


def eighteen_feature_table(spark: SparkSession, root: str) -> FeatureTable:
    """Hierarchical ages (min-max), fare quintiles, ticket groups and five title groups."""
    rows = _rows(spark, root)
    train = _fit_frame(rows)
    medians = impute.group_medians(train, "age", ["sibsp", "parch", "pclass"])
    aged = impute.fill_by_group(rows, "age", medians, ["sibsp", "parch", "pclass"],
                                age_median(train))
    lo, hi = encode.fit_range(_train(aged), F.col("_filled"))
    donor = _donor_fare(train)
    fared = aged.withColumn("fare", F.coalesce(F.col("fare"), F.lit(donor).cast("double")))
    edges = _quintile_edges(_train(fared))
    group = ticket_group(ticket_initial("ticket"))
    ticket_levels = encode.vocabulary(_train(fared), group)
    title = five_group_title(title_between("name"))
    port = F.coalesce(F.col("port"), F.lit("S"))
    ticket_cols = encode.one_hot_columns(group, ticket_levels, "ticket")
    title_cols = [(title == F.lit(t)).cast("int").alias(f"title_{t}") for t in FIVE_TITLE_LEVELS]
    frame = fared.select(
        *KEYS, "pclass",
        F.when(F.col("sex_n") == "female", 1).otherwise(0).alias("sex"),
        encode.min_max_scaled(F.col("_filled"), lo, hi).alias("age"),
        (F.col("sibsp") + F.col("parch") + 1).alias("family"),
        right_closed_code(F.col("fare"), edges[1:5], first_code=1).cast("int").alias("fare_bin"),
        encode.map_codes(port, PORT_CODES).cast("int").alias("embarked"),
        *ticket_cols, *title_cols)
    features = [c for c in frame.columns if c not in KEYS]
    return FeatureTable(frame, features)


def eighteen_features(spark: SparkSession, root: str) -> DataFrame:
    """The eighteen-feature table of both splits."""
    return eighteen_feature_table(spark, root).frame


def banded_onehot_table(spark: SparkSession, root: str, seed: int = 0) -> FeatureTable:
    """Labelled bands, family and title features; numerics standardised, text one-hot.

    Numerics (sex, sibsp, parch, relatives, age × class, fare per person) are
    standardised with labelled moments; text columns (port, title, age band,
    fare band, class label, travelling alone) become one-hot columns with
    labelled vocabularies. Free text with unbounded vocabularies (name, ticket,
    cabin) is left out.
    """
    rows = _rows(spark, root)
    train = _fit_frame(rows)
    aged = _random_age(rows, train, seed)
    relatives = F.col("sibsp") + F.col("parch")
    fare_int = F.coalesce(F.col("fare"), F.lit(0.0)).cast("int")
    base = aged.select(
        *KEYS,
        F.when(F.col("sex_n") == "female", 1).otherwise(0).alias("sex"),
        "sibsp", "parch", relatives.alias("relatives"),
        (F.col("age_int") * F.col("pclass")).alias("age_class"),
        (fare_int / (relatives + 1)).cast("int").alias("fare_per_person"),
        F.coalesce(F.col("port"), F.lit("S")).alias("embarked"),
        F.coalesce(normalise_title(extract_title("name")), F.lit("NA")).alias("title"),
        right_closed_label(F.col("age_int"), BAND_AGE_EDGES, BAND_AGE_LABELS).alias("age_band"),
        right_closed_label(fare_int, BAND_FARE_EDGES, BAND_FARE_LABELS).alias("fare_band"),
        F.concat(F.lit("Class"), F.col("pclass").cast("string")).alias("class_label"),
        F.when(relatives > 0, F.lit("No")).otherwise(F.lit("Yes")).alias("travelled_alone"),
    ).cache()
    numeric = ["sex", "sibsp", "parch", "relatives", "age_class", "fare_per_person"]
    text = ["embarked", "title", "age_band", "fare_band", "class_label", "travelled_alone"]
    tr = _train(base)
    moments = encode.fit_moments(tr, numeric, population=True)
    onehots = []
    for c in text:
        onehots += encode.one_hot_columns(F.col(c), encode.vocabulary(tr, F.col(c)), c)
    frame = base.select(*KEYS, *[encode.standardized(F.col(c), *moments[c]).alias(c)
                                 for c in numeric], *onehots)
    frame = frame.toDF(*[c.replace(" ", "_") for c in frame.columns])
    return FeatureTable(frame, [c for c in frame.columns if c not in KEYS])


def banded_onehot_features(spark: SparkSession, root: str) -> DataFrame:
    return banded_onehot_table(spark, root).frame


DESIGN_TERMS = ["intercept", "class_2", "class_3", "male", "port_q", "port_s", "age", "sibsp"]


def complete_case_rows(df: DataFrame, require_label: bool = True) -> DataFrame:
    """Treatment-coded design rows of the complete cases of any passenger frame."""
    sex = norm_sex("sex")
    port = norm_port("embarked")
    age = nan_to_null("age")
    needed = [F.col("pclass"), sex, age, F.col("sibsp"), F.col("parch"), port]
    if require_label:
        needed.append(F.col("survived"))
    cond = needed[0].isNotNull()
    for c in needed[1:]:
        cond = cond & c.isNotNull()
    label = [F.col("survived")] if require_label else []
    return df.where(cond).select(
        "passenger_id", *label, F.lit(1.0).alias("intercept"),
        (F.col("pclass") == 2).cast("double").alias("class_2"),
        (F.col("pclass") == 3).cast("double").alias("class_3"),
        (sex == "male").cast("double").alias("male"),
        (port == "Q").cast("double").alias("port_q"),
        (port == "S").cast("double").alias("port_s"),
        age.alias("age"), F.col("sibsp").cast("double").alias("sibsp"),
        F.col("parch").cast("double").alias("parch"))


def complete_case_design(spark: SparkSession, root: str) -> DataFrame:
    """Complete labelled rows with treatment-coded class, sex and port."""
    return complete_case_rows(labelled(spark, root))


COMPLETE_CASE_DESIGN_SQL = r"""
WITH t AS (
  SELECT * REPLACE (CASE WHEN isnan(age) THEN NULL ELSE age END AS age) FROM train_passengers
  QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at) = 1
), c AS (
  SELECT passenger_id, survived, pclass, lower(trim(sex)) AS sx, upper(trim(embarked)) AS pt,
         age, sibsp, parch FROM t
  WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
    AND sibsp IS NOT NULL AND parch IS NOT NULL AND embarked IS NOT NULL
)
SELECT passenger_id, survived, 1.0::DOUBLE AS intercept, (pclass = 2)::DOUBLE AS class_2,
       (pclass = 3)::DOUBLE AS class_3, (sx = 'male')::DOUBLE AS male,
       (pt = 'Q')::DOUBLE AS port_q, (pt = 'S')::DOUBLE AS port_s, age::DOUBLE AS age,
       sibsp::DOUBLE AS sibsp, parch::DOUBLE AS parch
FROM c
"""

