"""Feature jobs over the usable samples, each built on the matching ``pyspark.ml.feature`` stage.

Vectors leave the jobs as ``array<double>`` so results can be stored and compared as plain
columns.
"""

from __future__ import annotations

from pyspark.ml.feature import (
    DCT,
    PCA,
    Binarizer,
    Bucketizer,
    ElementwiseProduct,
    Imputer,
    IndexToString,
    Interaction,
    MaxAbsScaler,
    MinMaxScaler,
    Normalizer,
    OneHotEncoder,
    PolynomialExpansion,
    RFormula,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
    VectorSlicer,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewright.functions.vectors import neg_zero_free, to_array
from pipewright.operators.ranking import exact_quantiles
from pipewright.sources.samples import (
    DISTINCT_SAMPLES_SQL,
    FEATURES,
    USABLE_SAMPLES_SQL,
    distinct_samples,
    raw_samples,
    usable_samples,
)

# Bands of the response: (-inf, 5), [5, 10), [10, 15), [15, +inf).
TARGET_SPLITS = [float("-inf"), 5.0, 10.0, 15.0, float("inf")]
# Slot weights of the element-wise scaling job.
SLOT_WEIGHTS = [1.0, 0.5, 2.0, 0.0, -1.0]


def _assembled(df: DataFrame, cols: list[str] = FEATURES, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out).transform(df)


def _nan_if_null(col: str):
    return F.coalesce(F.col(col), F.lit(float("nan")))


def string_index_grp(spark: SparkSession, root: str) -> DataFrame:
    """Category levels by falling frequency (ties by name); null grp gets the next index."""
    usable = usable_samples(spark, root).select("grp")
    model = StringIndexer(inputCol="grp", outputCol="grp_index", handleInvalid="keep", stringOrderType="frequencyDesc").fit(usable)
    return model.transform(usable).groupBy("grp", "grp_index").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def _indexed_grp(spark: SparkSession, root: str) -> DataFrame:
    rows = usable_samples(spark, root).where(F.col("grp").isNotNull()).select("sample_id", "grp")
    model = StringIndexer(inputCol="grp", outputCol="grp_index", stringOrderType="frequencyDesc").fit(rows)
    return model.transform(rows), model


def index_to_string_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Index grp, then map the index back to the level name; the round trip returns the input."""
    indexed, model = _indexed_grp(spark, root)
    back = IndexToString(inputCol="grp_index", outputCol="grp_back", labels=model.labels).transform(indexed)
    return back.select("sample_id", "grp_index", "grp_back")


def one_hot_grp(spark: SparkSession, root: str) -> DataFrame:
    """Indicator slots of the grp index, the least frequent level dropped."""
    indexed, _ = _indexed_grp(spark, root)
    encoded = OneHotEncoder(inputCol="grp_index", outputCol="onehot", dropLast=True).fit(indexed).transform(indexed)
    return encoded.select("sample_id", to_array("onehot").alias("onehot"))


def vector_index_slots(spark: SparkSession, root: str) -> DataFrame:
    """Detect slots with at most 20 distinct values and replace their values by category ids."""
    c = F.greatest(F.lit(-3.0), F.least(F.lit(3.0), F.floor("data_4").cast("double")))
    rows = usable_samples(spark, root).select("sample_id", c.alias("c"), "data_1")
    v = _assembled(rows, ["c", "data_1"], "v")
    model = VectorIndexer(inputCol="v", outputCol="indexed", maxCategories=20).fit(v)
    return model.transform(v).select("sample_id", to_array("indexed").alias("indexed"))


def rformula_design(spark: SparkSession, root: str) -> DataFrame:
    """Features and label from the formula ``target ~ grp + data_1``."""
    rows = usable_samples(spark, root).where(F.col("grp").isNotNull() & F.col("target").isNotNull())
    # An existing column named like the formula's label would be taken as the label.
    rows = rows.select("sample_id", "grp", "data_1", "target")
    formula = RFormula(formula="target ~ grp + data_1", stringIndexerOrderType="frequencyDesc")
    out = formula.fit(rows).transform(rows)
    return out.select("sample_id", to_array("features").alias("features"), "label")


def binarize_feature(spark: SparkSession, root: str) -> DataFrame:
    """1.0 where data_1 > 0.5, else 0.0."""
    rows = usable_samples(spark, root).select("sample_id", "data_1")
    return Binarizer(threshold=0.5, inputCol="data_1", outputCol="flag").transform(rows).select("sample_id", "flag")


def bucketize_target(spark: SparkSession, root: str) -> DataFrame:
    """Fixed response bands; null or NaN response goes to the extra band."""
    rows = distinct_samples(raw_samples(spark, root)).select("sample_id", _nan_if_null("target").alias("target"))
    stage = Bucketizer(splits=TARGET_SPLITS, inputCol="target", outputCol="band", handleInvalid="keep")
    return stage.transform(rows).select("sample_id", "band")


def quantile_buckets_target(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartile boundaries of the response, then buckets [lower, upper).

    The boundaries are exact order statistics found without collecting the column; a
    response without value gets the bucket after the last.
    """
    rows = distinct_samples(raw_samples(spark, root)).select("sample_id", "target")
    cuts = exact_quantiles(rows, "target", [0.25, 0.5, 0.75])
    splits = [float("-inf")] + sorted(set(cuts)) + [float("inf")]
    prepared = rows.select("sample_id", _nan_if_null("target").alias("target"))
    stage = Bucketizer(splits=splits, inputCol="target", outputCol="bucket", handleInvalid="keep")
    return stage.transform(prepared).select("sample_id", "bucket")


def assemble_and_slice(spark: SparkSession, root: str) -> DataFrame:
    """The five features as one vector, and slots 1 and 3 sliced out of it."""
    v = _assembled(usable_samples(spark, root))
    sliced = VectorSlicer(inputCol="features", outputCol="sliced", indices=[1, 3]).transform(v)
    return sliced.select("sample_id", to_array("features").alias("features"), to_array("sliced").alias("sliced"))


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Missing (null or NaN) feature values replaced by the column mean over distinct samples."""
    rows = distinct_samples(raw_samples(spark, root)).select("sample_id", *FEATURES)
    outs = [f"{c}_imp" for c in FEATURES]
    model = Imputer(inputCols=FEATURES, outputCols=outs, strategy="mean").fit(rows)
    return model.transform(rows).select("sample_id", *[F.col(o).alias(c) for o, c in zip(outs, FEATURES)])


def _scaled(spark: SparkSession, root: str, stage) -> DataFrame:
    v = _assembled(usable_samples(spark, root).select("sample_id", *FEATURES))
    return stage.fit(v).transform(v).select("sample_id", to_array("scaled").alias("scaled"))


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Centre each feature and divide by its sample standard deviation."""
    return _scaled(spark, root, StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Rescale each feature to [0, 1]; a constant feature maps to 0.5."""
    return _scaled(spark, root, MinMaxScaler(inputCol="features", outputCol="scaled", min=0.0, max=1.0))


def maxabs_scale(spark: SparkSession, root: str) -> DataFrame:
    """Divide each feature by its largest absolute value."""
    return _scaled(spark, root, MaxAbsScaler(inputCol="features", outputCol="scaled"))


def normalize_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each feature vector scaled to unit 2-norm and unit 1-norm."""
    v = _assembled(usable_samples(spark, root).select("sample_id", *FEATURES))
    v = Normalizer(inputCol="features", outputCol="n2", p=2.0).transform(v)
    v = Normalizer(inputCol="features", outputCol="n1", p=1.0).transform(v)
    return v.select("sample_id", to_array("n2").alias("l2"), to_array("n1").alias("l1"))


def polynomial_degree2(spark: SparkSession, root: str) -> DataFrame:
    """Monomials of data_1 and data_2 up to degree two: x, x^2, y, xy, y^2."""
    v = _assembled(usable_samples(spark, root).select("sample_id", "data_1", "data_2"), ["data_1", "data_2"], "xy")
    out = PolynomialExpansion(inputCol="xy", outputCol="poly", degree=2).transform(v)
    return out.select("sample_id", to_array("poly").alias("poly"))


def dct_features(spark: SparkSession, root: str) -> DataFrame:
    """Orthonormal DCT-II of [data_1, data_2, data_3]."""
    v = _assembled(usable_samples(spark, root).select("sample_id", "data_1", "data_2", "data_3"), FEATURES[:3], "x")
    out = DCT(inputCol="x", outputCol="dct", inverse=False).transform(v)
    return out.select("sample_id", to_array("dct").alias("dct"))


def elementwise_scale(spark: SparkSession, root: str) -> DataFrame:
    """Each feature slot multiplied by a fixed weight."""
    v = _assembled(usable_samples(spark, root).select("sample_id", *FEATURES))
    out = ElementwiseProduct(inputCol="features", outputCol="scaled", scalingVec=Vectors.dense(SLOT_WEIGHTS)).transform(v)
    return out.select("sample_id", neg_zero_free(to_array("scaled")).alias("scaled"))


def interaction_terms(spark: SparkSession, root: str) -> DataFrame:
    """All products between [data_1, data_2] and [data_3, data_4, data_5]."""
    rows = usable_samples(spark, root).select("sample_id", *FEATURES)
    rows = _assembled(_assembled(rows, FEATURES[:2], "a"), FEATURES[2:], "b")
    out = Interaction(inputCols=["a", "b"], outputCol="products").transform(rows)
    return out.select("sample_id", to_array("products").alias("products"))


def pca_top2(spark: SparkSession, root: str) -> DataFrame:
    """Projection on the two leading principal components and their shares of variance.

    Each component is signed so its largest-magnitude loading is positive; the projection
    is then a linear expression of the feature columns.
    """
    rows = usable_samples(spark, root).select("sample_id", *FEATURES)
    model = PCA(k=2, inputCol="features", outputCol="pcs").fit(_assembled(rows))
    loadings = model.pc.toArray()
    columns = []
    for j in range(2):
        vec = loadings[:, j]
        sign = 1.0 if vec[abs(vec).argmax()] >= 0 else -1.0
        expr = F.lit(0.0)
        for c, w in zip(FEATURES, vec):
            expr = expr + F.col(c) * F.lit(float(sign * w))
        columns.append(expr.alias(f"pc{j + 1}"))
    shares = [float(x) for x in model.explainedVariance.toArray()]
    return rows.select("sample_id", *columns, F.array(*[F.lit(s) for s in shares]).alias("explained"))


def chisq_select(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square independence test of each clipped, floored feature against the label;
    the two features with the smallest p-value (ties: larger statistic, then name) are selected."""
    cats = [F.greatest(F.lit(-3.0), F.least(F.lit(3.0), F.floor(c).cast("double"))).alias(c) for c in FEATURES]
    rows = _assembled(usable_samples(spark, root).select("label", *cats))
    test = ChiSquareTest.test(rows, "features", "label").first()
    stats = [
        (name, float(s), int(d), float(p))
        for name, s, d, p in zip(FEATURES, test.statistics.toArray(), test.degreesOfFreedom, test.pValues.toArray())
    ]
    table = spark.createDataFrame(stats, "feature string, statistic double, degrees_freedom int, p_value double")
    order = Window.orderBy(F.col("p_value").asc(), F.col("statistic").desc(), F.col("feature").asc())
    # Five rows, one per feature: a single-partition window is the plain choice here.
    return table.withColumn("selected", F.row_number().over(order) <= 2)



# Reference SQL of the feature jobs.
_U = f"WITH u AS ({USABLE_SAMPLES_SQL})"
_LEVELS = "lv AS (SELECT grp, count(*) AS n FROM u WHERE grp IS NOT NULL GROUP BY grp), " + (
    "ix AS (SELECT grp, CAST(row_number() OVER (ORDER BY n DESC, grp ASC) - 1 AS DOUBLE) AS gi FROM lv)"
)

STRING_INDEX_GRP_SQL = f"""{_U}, {_LEVELS}
SELECT ix.grp, ix.gi AS grp_index, lv.n AS n_rows FROM ix JOIN lv USING (grp)
UNION ALL
SELECT NULL, (SELECT CAST(count(*) AS DOUBLE) FROM lv), count(*) FROM u WHERE grp IS NULL HAVING count(*) > 0"""

INDEX_TO_STRING_ROUNDTRIP_SQL = f"""{_U}, {_LEVELS}
SELECT u.sample_id, ix.gi AS grp_index, u.grp AS grp_back FROM u JOIN ix USING (grp)"""

ONE_HOT_GRP_SQL = f"""{_U}, {_LEVELS}
SELECT u.sample_id,
       list_transform(range((SELECT count(*) FROM lv) - 1), lambda i: CASE WHEN i = ix.gi THEN 1.0 ELSE 0.0 END) AS onehot
FROM u JOIN ix USING (grp)"""

VECTOR_INDEX_SLOTS_SQL = f"""{_U},
c AS (SELECT sample_id, greatest(-3.0, least(3.0, floor(data_4))) AS c, data_1 FROM u),
vals AS (SELECT DISTINCT c FROM c),
z AS (SELECT count(*) FILTER (WHERE c = 0) AS has_zero FROM vals)
SELECT sample_id,
       [CASE WHEN c.c = 0 THEN 0.0
             ELSE CAST((SELECT count(*) FROM vals v WHERE v.c <> 0 AND v.c < c.c) + (SELECT has_zero FROM z) AS DOUBLE) END,
        data_1] AS indexed
FROM c"""

RFORMULA_DESIGN_SQL = f"""WITH u AS (SELECT * FROM ({USABLE_SAMPLES_SQL}) WHERE grp IS NOT NULL AND target IS NOT NULL), {_LEVELS}
SELECT u.sample_id,
       list_concat(list_transform(range((SELECT count(*) FROM lv) - 1), lambda i: CASE WHEN i = ix.gi THEN 1.0 ELSE 0.0 END),
                   [u.data_1]) AS features,
       u.target AS label
FROM u JOIN ix USING (grp)"""

BINARIZE_FEATURE_SQL = f"""{_U}
SELECT sample_id, CASE WHEN data_1 > 0.5 THEN 1.0 ELSE 0.0 END AS flag FROM u"""

BUCKETIZE_TARGET_SQL = f"""WITH d AS ({DISTINCT_SAMPLES_SQL})
SELECT sample_id,
       CASE WHEN target IS NULL OR isnan(target) THEN 4.0 WHEN target < 5 THEN 0.0 WHEN target < 10 THEN 1.0
            WHEN target < 15 THEN 2.0 ELSE 3.0 END AS band
FROM d"""

QUANTILE_BUCKETS_TARGET_SQL = f"""WITH d AS ({DISTINCT_SAMPLES_SQL}),
o AS (SELECT target AS t, row_number() OVER (ORDER BY target) AS rn, count(*) OVER () AS n
      FROM d WHERE target IS NOT NULL AND NOT isnan(target)),
s AS (SELECT DISTINCT t FROM o WHERE rn = ceil(n * 0.25) OR rn = ceil(n * 0.5) OR rn = ceil(n * 0.75))
SELECT sample_id,
       CAST(CASE WHEN target IS NULL OR isnan(target) THEN (SELECT count(*) + 1 FROM s)
                 ELSE (SELECT count(*) FROM s WHERE s.t <= d.target) END AS DOUBLE) AS bucket
FROM d"""

ASSEMBLE_AND_SLICE_SQL = f"""{_U}
SELECT sample_id, [data_1, data_2, data_3, data_4, data_5] AS features, [data_2, data_4] AS sliced FROM u"""

_MEANS = ", ".join(f"avg({c}) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS m_{c}" for c in FEATURES)
IMPUTE_MEAN_SQL = f"""WITH d AS ({DISTINCT_SAMPLES_SQL}), m AS (SELECT {_MEANS} FROM d)
SELECT sample_id, {", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN m_{c} ELSE {c} END AS {c}" for c in FEATURES)}
FROM d, m"""

_STATS = ", ".join(
    f"avg({c}) AS mean_{c}, stddev_samp({c}) AS sd_{c}, min({c}) AS lo_{c}, max({c}) AS hi_{c}, max(abs({c})) AS a_{c}"
    for c in FEATURES
)
STANDARD_SCALE_SQL = f"""{_U}, s AS (SELECT {_STATS} FROM u)
SELECT sample_id, [{", ".join(f"CASE WHEN sd_{c} = 0 THEN 0.0 ELSE ({c} - mean_{c}) / sd_{c} END" for c in FEATURES)}] AS scaled
FROM u, s"""

MINMAX_SCALE_SQL = f"""{_U}, s AS (SELECT {_STATS} FROM u)
SELECT sample_id, [{", ".join(f"CASE WHEN hi_{c} = lo_{c} THEN 0.5 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END" for c in FEATURES)}] AS scaled
FROM u, s"""

MAXABS_SCALE_SQL = f"""{_U}, s AS (SELECT {_STATS} FROM u)
SELECT sample_id, [{", ".join(f"CASE WHEN a_{c} = 0 THEN 0.0 ELSE {c} / a_{c} END" for c in FEATURES)}] AS scaled
FROM u, s"""

_L2 = "sqrt(" + " + ".join(f"{c} * {c}" for c in FEATURES) + ")"
_L1 = "(" + " + ".join(f"abs({c})" for c in FEATURES) + ")"
NORMALIZE_ROWS_SQL = f"""{_U}
SELECT sample_id,
       [{", ".join(f"CASE WHEN {_L2} = 0 THEN 0.0 ELSE {c} / {_L2} END" for c in FEATURES)}] AS l2,
       [{", ".join(f"CASE WHEN {_L1} = 0 THEN 0.0 ELSE {c} / {_L1} END" for c in FEATURES)}] AS l1
FROM u"""

POLYNOMIAL_DEGREE2_SQL = f"""{_U}
SELECT sample_id, [data_1, data_1 * data_1, data_2, data_1 * data_2, data_2 * data_2] AS poly FROM u"""

DCT_FEATURES_SQL = f"""{_U}
SELECT sample_id, [
  sqrt(1.0 / 3) * (data_1 + data_2 + data_3),
  sqrt(2.0 / 3) * (data_1 * cos(pi() * 0.5 / 3) + data_2 * cos(pi() * 1.5 / 3) + data_3 * cos(pi() * 2.5 / 3)),
  sqrt(2.0 / 3) * (data_1 * cos(pi() * 0.5 * 2 / 3) + data_2 * cos(pi() * 1.5 * 2 / 3) + data_3 * cos(pi() * 2.5 * 2 / 3))
] AS dct FROM u"""

ELEMENTWISE_SCALE_SQL = f"""{_U}
SELECT sample_id, [data_1 * 1.0, data_2 * 0.5, data_3 * 2.0, data_4 * 0.0 + 0.0, data_5 * -1.0] AS scaled FROM u"""

INTERACTION_TERMS_SQL = f"""{_U}
SELECT sample_id, [data_1 * data_3, data_1 * data_4, data_1 * data_5, data_2 * data_3, data_2 * data_4, data_2 * data_5]
       AS products FROM u"""
