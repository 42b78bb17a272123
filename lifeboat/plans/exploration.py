"""Exploration jobs over the labelled passengers.

Each job answers one question an analyst asks before modelling (survival by
title, missing values per column, ages per class ...). They read the labelled
table, drop repeated loads, normalise codes and aggregate. Where the answer can
be stated exactly in SQL, the SQL sits beside the job as ``<NAME>_SQL`` and the
tests compare the two on the same Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import extract_title, norm_port, norm_sex, normalise_title
from ..operators import profile
from ..sources.passengers import (PASSENGER_COLUMNS, SCORE, TRAIN, labelled, nan_to_null,
                                  read_table)

# Shared SQL prefix: one row per labelled passenger, NaN read as NULL.
DISTINCT_TRAIN_SQL = r"""
WITH d AS (
  SELECT * REPLACE (CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
                    CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare)
  FROM train_passengers
  QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at) = 1
)
"""


def _clean(df: DataFrame) -> DataFrame:
    """NaN ages and fares as null."""
    return df.withColumn("age", nan_to_null("age")).withColumn("fare", nan_to_null("fare"))


def title_survival_rate(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate per regrouped title (rare titles merged, French forms mapped)."""
    df = labelled(spark, root).select(normalise_title(extract_title("name")).alias("title"),
                                      "survived")
    return (df.where(F.col("title").isNotNull()).groupBy("title")
            .agg(F.count(F.lit(1)).cast("long").alias("passengers"),
                 F.avg(F.col("survived").cast("double")).alias("survival_rate")))


TITLE_SURVIVAL_RATE_SQL = DISTINCT_TRAIN_SQL + r"""
, t AS (SELECT nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') AS raw, survived FROM d)
SELECT CASE WHEN raw IN ('Lady','Countess','Capt','Col','Don','Dr','Major','Rev','Sir',
                         'Jonkheer','Dona') THEN 'Rare'
            WHEN raw IN ('Mlle','Ms') THEN 'Miss'
            WHEN raw = 'Mme' THEN 'Mrs' ELSE raw END AS title,
       count(*)::BIGINT AS passengers, avg(survived)::DOUBLE AS survival_rate
FROM t WHERE raw IS NOT NULL GROUP BY 1
"""


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows, distinct passengers and columns of both passenger tables."""
    out = None
    for name in (TRAIN, SCORE):
        df = read_table(spark, root, name)
        row = df.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                     F.count_distinct("passenger_id").cast("long").alias("distinct_rows"))
        row = row.select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                         F.lit(len(df.columns)).cast("int").alias("columns"),
                         F.array(*[F.lit(c) for c in df.columns]).alias("column_names"))
        out = row if out is None else out.unionByName(row)
    return out


_TRAIN_COLS = ", ".join(f"'{c}'" for c in PASSENGER_COLUMNS)
_SCORE_COLS = ", ".join(f"'{c}'" for c in PASSENGER_COLUMNS if c != "survived")
TABLE_SHAPE_SQL = f"""
SELECT 'train_passengers' AS table_name, count(*)::BIGINT AS rows,
       count(DISTINCT passenger_id)::BIGINT AS distinct_rows, 14::INTEGER AS columns,
       [{_TRAIN_COLS}] AS column_names FROM train_passengers
UNION ALL
SELECT 'score_passengers', count(*)::BIGINT, count(DISTINCT passenger_id)::BIGINT, 13::INTEGER,
       [{_SCORE_COLS}] FROM score_passengers
"""


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, non-null and null count per column of the distinct labelled passengers."""
    return profile.column_profile(labelled(spark, root), nan_as_null=["age", "fare"])


_TYPES = {"passenger_id": "bigint", "voyage_id": "bigint", "survived": "int", "pclass": "int",
          "name": "string", "sex": "string", "age": "double", "sibsp": "int", "parch": "int",
          "ticket": "string", "fare": "double", "cabin": "string", "embarked": "string",
          "recorded_at": "timestamp"}
COLUMN_PROFILE_SQL = DISTINCT_TRAIN_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c})::BIGINT AS non_null, "
    f"(count(*) - count({c}))::BIGINT AS nulls FROM d\n" for c, t in _TYPES.items())


TEXT_COLUMNS = ["name", "sex", "ticket", "cabin", "embarked"]


def describe_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Count, distinct count, top value and its frequency per stored text column."""
    return profile.describe_text(labelled(spark, root), TEXT_COLUMNS)


DESCRIBE_CATEGORICAL_SQL = DISTINCT_TRAIN_SQL + ", v AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM d WHERE {c} IS NOT NULL"
    for c in TEXT_COLUMNS) + r"""),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY 1, 2)
SELECT column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS distinct_count,
       arg_min(value, (-n, value)) AS top, max(n)::BIGINT AS top_freq
FROM c GROUP BY 1
"""

NUMERIC_COLUMNS = ["survived", "pclass", "age", "sibsp", "parch", "fare"]


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample deviation, minimum and maximum of each numeric column."""
    return profile.numeric_summary(_clean(labelled(spark, root)), NUMERIC_COLUMNS)


NUMERIC_SUMMARY_SQL = DISTINCT_TRAIN_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END::DOUBLE AS std, "
    f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM d\n" for c in NUMERIC_COLUMNS)


def target_rate_by_feature(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate and count per value of class, sex, port and family features."""
    df = labelled(spark, root)
    family = F.col("sibsp") + F.col("parch") + 1
    features = {
        "pclass": F.col("pclass"), "sex": norm_sex("sex"), "embarked": norm_port("embarked"),
        "sibsp": F.col("sibsp"), "parch": F.col("parch"), "family_size": family,
        "is_alone": F.when(family == 1, 1).otherwise(0),
    }
    return profile.target_rate(df, features, "survived")


TARGET_RATE_BY_FEATURE_SQL = DISTINCT_TRAIN_SQL + r"""
, f AS (
  SELECT 'pclass' AS feature, pclass::VARCHAR AS value, survived FROM d
  UNION ALL SELECT 'sex', lower(trim(sex)), survived FROM d
  UNION ALL SELECT 'embarked', upper(trim(embarked)), survived FROM d
  UNION ALL SELECT 'sibsp', sibsp::VARCHAR, survived FROM d
  UNION ALL SELECT 'parch', parch::VARCHAR, survived FROM d
  UNION ALL SELECT 'family_size', (sibsp + parch + 1)::VARCHAR, survived FROM d
  UNION ALL SELECT 'is_alone', CASE WHEN sibsp + parch + 1 = 1 THEN '1' ELSE '0' END, survived FROM d
)
SELECT feature, value, count(*)::BIGINT AS passengers, avg(survived)::DOUBLE AS survival_rate
FROM f WHERE value IS NOT NULL GROUP BY 1, 2
"""


def class_group_means(spark: SparkSession, root: str) -> DataFrame:
    """Passenger count and mean of each numeric column per ticket class."""
    return profile.group_means(_clean(labelled(spark, root)), ["pclass"],
                               ["survived", "age", "sibsp", "parch", "fare"])


CLASS_GROUP_MEANS_SQL = DISTINCT_TRAIN_SQL + r"""
SELECT pclass, count(*)::BIGINT AS passengers, avg(survived)::DOUBLE AS survived,
       avg(age)::DOUBLE AS age, avg(sibsp)::DOUBLE AS sibsp, avg(parch)::DOUBLE AS parch,
       avg(fare)::DOUBLE AS fare
FROM d GROUP BY pclass
"""

VALUE_COUNT_COLUMNS = ["embarked", "sex", "pclass", "sibsp", "parch", "cabin", "ticket"]


def value_counts(spark: SparkSession, root: str, column: str = "embarked") -> DataFrame:
    """Frequency of each stored value of one column, most frequent first."""
    if column not in VALUE_COUNT_COLUMNS:
        raise ValueError(f"value_counts supports {VALUE_COUNT_COLUMNS}, not {column!r}")
    return profile.value_counts(labelled(spark, root), F.col(column))


VALUE_COUNTS_SQL = DISTINCT_TRAIN_SQL + r"""
, c AS (SELECT embarked::VARCHAR AS value, count(*)::BIGINT AS passengers
        FROM d WHERE embarked IS NOT NULL GROUP BY 1)
SELECT value, passengers,
       (row_number() OVER (ORDER BY passengers DESC, value ASC))::INTEGER AS position
FROM c
"""


def segment_outcome_shares(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts and shares by sex, and by sex crossed with high or low class."""
    df = labelled(spark, root).select(norm_sex("sex").alias("sex"), "pclass", "survived")
    level = F.when(F.col("pclass").isin(1, 2), F.lit("high")).otherwise(F.lit("low"))
    by_sex = profile.segment_shares(df, "sex", F.col("sex"), "survived")
    by_sex_class = profile.segment_shares(df, "sex_class",
                                          F.concat_ws("_", F.col("sex"), level), "survived")
    return by_sex.unionByName(by_sex_class)


SEGMENT_OUTCOME_SHARES_SQL = DISTINCT_TRAIN_SQL + r"""
, s AS (
  SELECT 'sex' AS segmentation, lower(trim(sex)) AS segment, survived FROM d
  UNION ALL
  SELECT 'sex_class', lower(trim(sex)) || '_' || CASE WHEN pclass IN (1, 2) THEN 'high' ELSE 'low' END,
         survived FROM d
), c AS (SELECT segmentation, segment, survived, count(*) AS n FROM s GROUP BY 1, 2, 3)
SELECT segmentation, segment, survived, n::BIGINT AS passengers,
       (n / sum(n) OVER (PARTITION BY segmentation, segment))::DOUBLE AS share
FROM c
"""


def title_sex_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Raw title by sex, zero-filled, to decide which titles to merge."""
    df = (labelled(spark, root)
          .select(extract_title("name").alias("title"), norm_sex("sex").alias("sex"))
          .where(F.col("title").isNotNull() & F.col("sex").isin("female", "male")))
    return profile.crosstab(df, "title", "sex", ["female", "male"])


TITLE_SEX_CROSSTAB_SQL = DISTINCT_TRAIN_SQL + r"""
, t AS (SELECT nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') AS title,
               lower(trim(sex)) AS sex FROM d)
SELECT title, count(*) FILTER (WHERE sex = 'female')::BIGINT AS female,
       count(*) FILTER (WHERE sex = 'male')::BIGINT AS male
FROM t WHERE title IS NOT NULL AND sex IN ('female', 'male') GROUP BY title
"""


def group_median_age(spark: SparkSession, root: str) -> DataFrame:
    """Interpolated median age per sex and class and its half-year rounding."""
    df = _clean(labelled(spark, root)).select(norm_sex("sex").alias("sex"), "pclass", "age")
    med = df.groupBy("sex", "pclass").agg(F.count("age").cast("long").alias("known_ages"),
                                          F.median("age").alias("median_age"))
    return med.withColumn("guess", F.floor(F.col("median_age") / 0.5 + 0.5) * 0.5)


GROUP_MEDIAN_AGE_SQL = DISTINCT_TRAIN_SQL + r"""
, m AS (SELECT lower(trim(sex)) AS sex, pclass, count(age)::BIGINT AS known_ages,
               quantile_cont(age, 0.5)::DOUBLE AS median_age FROM d GROUP BY 1, 2)
SELECT sex, pclass, known_ages, median_age, (floor(median_age / 0.5 + 0.5) * 0.5)::DOUBLE AS guess
FROM m
"""


def port_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent normalised port (alphabetical on ties), its count and known ports."""
    port = norm_port("embarked")
    df = labelled(spark, root).select(F.when(port != "", port).alias("port"))
    mode = profile.first_by_count(df, F.col("port"))
    return mode.select(F.col("value").alias("port"), F.col("count").alias("passengers"),
                       F.col("known"))


PORT_MODE_SQL = DISTINCT_TRAIN_SQL + r"""
, p AS (SELECT nullif(upper(trim(embarked)), '') AS port FROM d),
c AS (SELECT port, count(*) AS n FROM p WHERE port IS NOT NULL GROUP BY 1)
SELECT arg_min(port, (-n, port)) AS port, max(n)::BIGINT AS passengers, sum(n)::BIGINT AS known
FROM c
"""


def age_histogram_facets(spark: SparkSession, root: str) -> DataFrame:
    """Age counts in twenty equal-width bins per (class, outcome) facet."""
    df = _clean(labelled(spark, root)).select("pclass", "survived", "age").where(
        F.col("age").isNotNull())
    return profile.facet_histogram(df, "age", ["pclass", "survived"], bins=20)


AGE_HISTOGRAM_FACETS_SQL = DISTINCT_TRAIN_SQL + r"""
, a AS (SELECT pclass, survived, age FROM d WHERE age IS NOT NULL),
b AS (SELECT pclass, survived, min(age) AS lo, max(age) AS hi FROM a GROUP BY 1, 2),
x AS (SELECT a.pclass, a.survived, lo, hi,
             CASE WHEN hi = lo THEN 0
                  ELSE least(floor((age - lo) / ((hi - lo) / 20.0)), 19) END::INTEGER AS bin
      FROM a JOIN b USING (pclass, survived))
SELECT pclass, survived, bin, (lo + bin * ((hi - lo) / 20.0))::DOUBLE AS bin_lo,
       (lo + (bin + 1) * ((hi - lo) / 20.0))::DOUBLE AS bin_hi, count(*)::BIGINT AS passengers
FROM x GROUP BY pclass, survived, bin, lo, hi
"""


def fare_facet_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean fare by port, outcome and sex."""
    df = (_clean(labelled(spark, root))
          .select(norm_port("embarked").alias("embarked"), "survived",
                  norm_sex("sex").alias("sex"), "fare")
          .where(F.col("embarked").isNotNull()))
    return (df.groupBy("embarked", "survived", "sex")
            .agg(F.count(F.lit(1)).cast("long").alias("passengers"),
                 F.avg("fare").alias("mean_fare")))


FARE_FACET_MEANS_SQL = DISTINCT_TRAIN_SQL + r"""
SELECT upper(trim(embarked)) AS embarked, survived, lower(trim(sex)) AS sex,
       count(*)::BIGINT AS passengers, avg(fare)::DOUBLE AS mean_fare
FROM d WHERE embarked IS NOT NULL GROUP BY 1, 2, 3
"""


def age_outcome_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Joint counts of five-year age bins (top bin 80+) and outcome."""
    df = _clean(labelled(spark, root)).where(F.col("age").isNotNull())
    age_bin = F.least(F.greatest(F.floor(F.col("age") / 5), F.lit(0)), F.lit(16)).cast("int")
    return (df.select(age_bin.alias("age_bin"), "survived").groupBy("age_bin", "survived")
            .agg(F.count(F.lit(1)).cast("long").alias("passengers")))


AGE_OUTCOME_PAIR_COUNTS_SQL = DISTINCT_TRAIN_SQL + r"""
SELECT least(greatest(floor(age / 5), 0), 16)::INTEGER AS age_bin, survived,
       count(*)::BIGINT AS passengers
FROM d WHERE age IS NOT NULL GROUP BY 1, 2
"""

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def fare_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate fare deciles per class (rank error within 1% of the class size)."""
    df = _clean(labelled(spark, root)).select("pclass", "fare").where(F.col("fare").isNotNull())
    return profile.approx_quantiles(df, "fare", ["pclass"], DECILES, accuracy=10000)


def survival_rate_bootstrap_ci(spark: SparkSession, root: str, seed: int = 0,
                               resamples: int = 1000) -> DataFrame:
    """Survival rate per port, class and sex with a 95% bootstrap interval."""
    df = (labelled(spark, root)
          .select(norm_port("embarked").alias("embarked"), "pclass",
                  norm_sex("sex").alias("sex"), "survived")
          .where(F.col("embarked").isNotNull()))
    return profile.mean_interval_bootstrap(df, "survived", ["embarked", "pclass", "sex"],
                                           seed=seed, resamples=resamples)


def age_density_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of age per class on a 1000-point grid."""
    df = _clean(labelled(spark, root)).select("pclass", "age").where(F.col("age").isNotNull())
    return profile.kernel_density(df, "age", ["pclass"], points=1000)


AGE_DENSITY_BY_CLASS_SQL = DISTINCT_TRAIN_SQL + r"""
, a AS (SELECT pclass, age FROM d WHERE age IS NOT NULL),
s AS (SELECT pclass, count(*) AS n, stddev_samp(age) AS sd, min(age) AS lo, max(age) AS hi
      FROM a GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(age) > 0),
g AS (SELECT pclass, n, sd * pow(n, -0.2) AS h, i AS point,
             lo - (hi - lo) / 2 + i * ((hi - lo) * 2.0 / 999) AS x
      FROM s, range(0, 1000) t(i))
SELECT g.pclass, point::INTEGER AS point, x::DOUBLE AS age,
       (sum(exp(-((x - a.age) / h) * ((x - a.age) / h) / 2)) / (n * h * sqrt(2 * pi())))::DOUBLE
         AS density
FROM g JOIN a ON g.pclass = a.pclass GROUP BY g.pclass, point, x, n, h
"""

