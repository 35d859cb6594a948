"""Scope requests: typed options of model runs submitted as raw text, the market
features of every accepted request, and one clustering per request.

All requests are evaluated together. Prepared tickets are joined once with
the accepted request table, by the codes that a scope names, and each ticket row then feeds the aggregates of every request whose scope it
matches; grouping keys gain ``request_id``. Clustering runs every request's
k sweep and final fit in lockstep.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odlens.functions.scope import request_scope_condition
from odlens.operators.kmeans import DEFAULT_SEED, GroupedKMeans, distinct_vector_counts, prepare_points
from odlens.operators.diagnostics import knee_of
from odlens.operators.markets import market_features
from odlens.operators.vectors import standardize
from odlens.schemas import INDICATOR_PREFIX, MARKET_FEATURE_COLUMNS, MARKET_MEASURES
from odlens.session import materialize

LIST_OPTIONS = {"state": "states", "airport": "airports", "rpcarrier": "carriers"}
K_RANGE = (2, 17)
DEFAULT_K = 3


def _trimmed(c: Column) -> Column:
    return F.trim(c, F.lit(" \t\n\r\f\v"))


def _unset(c: Column) -> Column:
    return c.isNull() | (_trimmed(c) == "") | (c == "None")


def _code_list(raw: str) -> Column:
    """The codes of a comma-separated list, or null; any text may be a code."""
    c = F.col(raw)
    items = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.split(c, ","), lambda x: F.upper(_trimmed(x))), lambda x: x != "")))
    return F.when(_unset(c) | (F.size(items) == 0), F.lit(None)).otherwise(items)


def _whole_number(raw: str, minimum: int = 0, maximum: int = (1 << 63) - 1):
    c = F.col(raw)
    text = F.trim(c)
    number = F.when(text.rlike("^[0-9]+$"), F.expr(f"try_cast(trim(`{raw}`) AS BIGINT)"))
    ok = number.isNotNull() & number.between(minimum, maximum)
    value = F.when(_unset(c), F.lit(None)).otherwise(F.when(ok, number))
    error = F.when(~_unset(c) & ~ok, F.lit(
        f"{raw}: not a whole number" + (f" of at least {minimum}" if minimum else "")))
    return value, error


def _flag(raw: str):
    c = F.col(raw)
    low = F.lower(F.trim(c))
    value = F.when(_unset(c), F.lit(None)).when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    error = F.when(~_unset(c) & ~low.isin("true", "false"), F.lit(f"{raw}: not true or false"))
    return value, error


def parse_scope_requests(requests: DataFrame) -> DataFrame:
    """Validate and type every request; malformed options reject the request with a reason."""
    parsed, errors = {}, []
    for raw, name in LIST_OPTIONS.items():
        parsed[name] = _code_list(raw)
    parsed["roundtrip"], error = _flag("roundtrip")
    errors.append(error)
    for raw in ("distance_min", "distance_max"):
        parsed[raw], error = _whole_number(raw)
        errors.append(error)
    n_clusters, error = _whole_number("n_clusters", minimum=2, maximum=(1 << 31) - 1)
    parsed["n_clusters"] = n_clusters.cast("int")
    errors.append(error)
    reason = F.concat_ws("; ", *errors)
    ok = reason == ""
    out = requests.select("request_id", F.col("submitted_at").cast("timestamp").alias("submitted_at"),
                          F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
                          F.when(ok, F.lit(None).cast("string")).otherwise(reason).alias("reason"),
                          *[F.when(ok, col).alias(name) for name, col in parsed.items()])
    return out.select("request_id", "submitted_at", "status", "reason",
                      F.col("states").cast("array<string>"), F.col("airports").cast("array<string>"),
                      F.col("carriers").cast("array<string>"), F.col("roundtrip").cast("boolean"),
                      F.col("distance_min").cast("bigint"), F.col("distance_max").cast("bigint"),
                      F.col("n_clusters").cast("int"))


def accepted_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "ok").drop("status", "reason")


def quarantine_rejected(parsed: DataFrame, path: str) -> None:
    parsed.where(F.col("status") == "rejected").write.mode("overwrite").parquet(path)


def tickets_per_request(prepared: DataFrame, accepted: DataFrame) -> DataFrame:
    """Prepared tickets tagged with every accepted request whose scope they match.

    A request is filed under the codes of one of its options: its airports, else its
    states, else its carriers; one without codes is filed under a code that all tickets
    have. Tickets meet requests by equal codes, so each is compared only with requests
    that name it, and only for the options left. A ticket with both ends in a
    request is taken at the first of them.
    """
    options = ["states", "airports", "carriers", "roundtrip", "distance_min", "distance_max"]
    filed = F.coalesce("airports", "states", "carriers", F.array(F.lit("")))
    kind = F.when(F.col("airports").isNotNull(), 1).when(F.col("states").isNotNull(), 2).when(F.col("carriers").isNotNull(), 3).otherwise(0)
    scopes = accepted.select("request_id", kind.alias("_kind"), F.array_distinct(filed).alias("_r_codes"),
                             *[F.col(c).alias(f"_r_{c}") for c in options]).withColumn("_code", F.explode("_r_codes"))

    def code(kind: int, value: Column, before: Column) -> Column:
        return F.struct(F.lit(kind).alias("_kind"), value.alias("_code"), before.alias("_before"))

    none = F.lit(None).cast("string")
    own = F.array(code(0, F.lit(""), none), code(1, F.col("Origin"), none), code(1, F.col("Dest"), F.col("Origin")),
                  code(2, F.col("OriginState"), none), code(2, F.col("DestState"), F.col("OriginState")), code(3, F.col("RPCarrier"), none))
    met = prepared.select("*", F.inline(own)).join(scopes, ["_kind", "_code"])
    again = F.col("_before").isNotNull() & F.array_contains("_r_codes", F.col("_before"))
    return met.where(~again & request_scope_condition(prefix="_r_")).drop(
        "_kind", "_code", "_before", "_r_codes", *[f"_r_{c}" for c in options])


def od_features_per_request(prepared: DataFrame, parsed: DataFrame) -> DataFrame:
    """Market features of every accepted request in one long table (no indicators)."""
    tagged = tickets_per_request(prepared, accepted_requests(parsed))
    return market_features(tagged, group=["request_id"]).select("request_id", *MARKET_FEATURE_COLUMNS)


def request_vectors(features: DataFrame) -> DataFrame:
    """Per request: vocabulary of leading carriers and each market's feature vector.

    The vector is the fourteen measures followed by one indicator per carrier
    of that request's vocabulary (ascending code order).
    """
    vocab = (features.where(F.col("TopCarrier").isNotNull()).groupBy("request_id")
             .agg(F.array_sort(F.collect_set("TopCarrier")).alias("vocabulary")))
    no_null = F.lit(True)
    for c in MARKET_MEASURES:
        no_null = no_null & F.col(c).isNotNull()
    joined = features.where(no_null).join(vocab, "request_id", "left").withColumn(
        "vocabulary", F.coalesce("vocabulary", F.array().cast("array<string>")))
    indicators = F.transform("vocabulary", lambda code: F.when(F.col("TopCarrier") == code, F.lit(1.0))
                             .otherwise(F.lit(0.0)))
    vec = F.concat(F.array(*[F.col(c).cast("double") for c in MARKET_MEASURES]), indicators)
    return joined.select("request_id", "OD_ndir", vec.alias("features"), "vocabulary")


def cluster_markets_per_request(features: DataFrame, parsed: DataFrame, seed: int = DEFAULT_SEED,
                                k_range=K_RANGE):
    """k, labels and fits of every accepted request's markets.

    Returns ``(labels, models)``: labels has (request_id, OD_ndir, k_used,
    cluster_kmeans), models the rows of ``request_models``.
    """
    vectors = materialize(request_vectors(features))
    scaled, statistics = standardize(vectors, group=["request_id"])
    scaled = materialize(scaled)
    distinct = {b[0]: n for b, n in distinct_vector_counts(scaled, "scaled", ["request_id"]).items()}
    given = {r["request_id"]: r["n_clusters"] for r in
             accepted_requests(parsed).select("request_id", "n_clusters").collect()}
    engine = GroupedKMeans(materialize(prepare_points(scaled, "OD_ndir", "scaled", ["request_id"])),
                           base_cols=["request_id"], seed=seed)
    sweep_specs = [((rid,), k) for rid, n in distinct.items() if given.get(rid) is None
                   for k in range(k_range[0], k_range[1] + 1) if k <= n]
    sweep = engine.fit(sweep_specs) if sweep_specs else {}
    k_used = {}
    for rid, n in distinct.items():
        k = given.get(rid)
        if k is None:
            k = knee_of({kk: r.cost for (b, kk), r in sweep.items() if b == (rid,)})
        k_used[rid] = max(1, min(int(k if k is not None else DEFAULT_K), n))
    final_specs = [((rid,), k) for rid, k in k_used.items() if ((rid,), k) not in sweep]
    fits = dict(engine.fit(final_specs)) if final_specs else {}
    chosen = {rid: (sweep.get(((rid,), k)) or fits[((rid,), k)]) for rid, k in k_used.items()}
    k_used = {rid: f.k for rid, f in chosen.items()}
    labels = engine.assign({(rid,): [(k_used[rid], f.centers)] for rid, f in chosen.items()},
                           tag_col="k_used")
    labels = labels.select("request_id", F.col("_id").alias("OD_ndir"), F.col("k_used").cast("int"),
                           "cluster_kmeans")
    return labels, request_models(vectors, statistics, chosen)


def request_summaries(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (request, cluster): market count, the mean of each measure, and that of each carrier's indicator as a map."""
    joined = request_vectors(features).join(labels, ["request_id", "OD_ndir"], "inner")
    means = joined.groupBy("request_id", "k_used", "cluster_kmeans").agg(
        F.count(F.lit(1)).alias("OD_ndir_count"), F.first("vocabulary").alias("vocabulary"),
        vector_to_array(Summarizer.mean(array_to_vector("features"))).alias("means"))
    indicators = F.slice("means", len(MARKET_MEASURES) + 1, F.size("vocabulary"))
    return means.select("request_id", "k_used", "cluster_kmeans", "OD_ndir_count",
                        *[F.get("means", F.lit(i)).alias(c) for i, c in enumerate(MARKET_MEASURES)],
                        F.map_from_arrays("vocabulary", indicators).alias("TopCarrier_MktShare"))


def request_models(vectors: DataFrame, statistics: DataFrame, fits: dict) -> DataFrame:
    """Each request's model, one row per feature, as ``load_model`` reads it from a request's folder.

    ``fits`` maps request_id to its final fit; scaling and feature names come from the data.
    """
    values = vectors.sparkSession.createDataFrame(
        [(int(rid), i, [float(v) for v in column]) for rid, f in fits.items() for i, column in enumerate(f.centers.T)],
        "request_id bigint, position int, centroid_values array<double>")
    names = F.concat(F.array(*[F.lit(m) for m in MARKET_MEASURES]),
                     F.transform("vocabulary", lambda code: F.concat(F.lit(INDICATOR_PREFIX), code)))
    named = (vectors.groupBy("request_id").agg(F.first("vocabulary").alias("vocabulary"))
             .select("request_id", F.posexplode(names).alias("position", "feature_name")))
    return (named.join(statistics, ["request_id", "position"]).join(values, ["request_id", "position"])
            .select("request_id", "position", "feature_name", "mean", "deviation", "centroid_values",
                    F.lit(None).cast("string").alias("meta")))
