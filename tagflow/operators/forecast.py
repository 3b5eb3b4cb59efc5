"""Forecast requests: dates, domains, grids and scoring against model term tables.

A request asks for a date range (day-first text bounds, inclusive) or a single day, and
for one zone and one product group or ``all`` of them (exactly ``all``, lower case).
Models are tables: ``forecast_models`` (kind, label transform, intercept, what to do
with unseen values) and ``model_terms`` (one weight per field and category value).
Any number of models and requests is answered by one plan: a request's dates, zones and
groups are weighed first, then crossed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.calendar import CALENDAR_FIELDS, calendar_columns
from tagflow.functions.timeparse import date_of, request_date

ALL = "all"
GRID_COLUMNS = ["request_id", "day", "zone", "product_group"]
_VALUES = "array<struct<value: string, weight: double>>"


def with_bounds(requests: DataFrame) -> DataFrame:
    """``requests`` with ``start``, ``end`` and ``valid``, which is false when a date is not real."""
    is_range = F.col("kind") == "range"
    day = date_of(F.col("year"), F.col("month"), F.col("day_of_month"))
    start = F.when(is_range, request_date("start_text")).otherwise(day)
    end = F.when(is_range, request_date("end_text")).otherwise(day)
    bounded = requests.withColumns({"start": start, "end": end})
    return bounded.withColumn("valid", F.col("start").isNotNull() & F.col("end").isNotNull())


def request_bounds(requests: DataFrame) -> DataFrame:
    """``request_id, start, end, valid``: parsed bounds; invalid when a date is not real."""
    return with_bounds(requests).select("request_id", "start", "end", "valid")


def request_dates(requests: DataFrame) -> DataFrame:
    """``request_id, day``: every date from start to end inclusive; none when reversed or invalid."""
    b = request_bounds(requests).where(F.col("valid") & (F.col("start") <= F.col("end")))
    return b.select("request_id", F.explode(F.sequence("start", "end")).alias("day"))


def model_fields(kind: Column) -> Column:
    """The request fields a model of ``kind`` resolves: zone, plus product group for conversion."""
    return F.when(kind == "conversion", F.array(F.lit("zone"), F.lit("product_group"))).otherwise(F.array(F.lit("zone")))


def _model_kinds(models: DataFrame) -> DataFrame:
    return models.select("model_id", F.col("kind").alias("model_kind"))


def forecast_domains(requests: DataFrame, models: DataFrame, terms: DataFrame) -> DataFrame:
    """``request_id, field, value``: each request's zones (and groups), ``all`` expanded.

    ``all`` expands to every value of the field among the model's terms, the null zone
    included; any other text stands for itself.  Requests of unknown models give no rows.
    """
    known = requests.join(_model_kinds(models), "model_id", "inner")
    wanted = known.select(
        "request_id",
        "model_id",
        F.explode(model_fields(F.col("model_kind"))).alias("field"),
        "zone",
        "product_group",
    ).select(
        "request_id",
        "model_id",
        "field",
        F.when(F.col("field") == "zone", F.col("zone")).otherwise(F.col("product_group")).alias("asked"),
    )
    values = terms.select("model_id", "field", "value").distinct()
    expanded = wanted.where(F.col("asked") == ALL).join(values, ["model_id", "field"], "inner")
    given = wanted.where(F.col("asked") != ALL).select("request_id", "model_id", "field", F.col("asked").alias("value"))
    return expanded.select("request_id", "model_id", "field", "value").unionByName(given)


def forecast_grid(requests: DataFrame, models: DataFrame, terms: DataFrame) -> DataFrame:
    """Dates x zones x groups per request, numbered in output order (group, zone, day).

    Zone-sales models have no group: their rows carry a null product group.  The grid is
    a full cross product of sorted domains, so a row's position follows from the ranks
    of its group and zone among the request's (small) domains and from its day offset:
    no sort over the grid itself, however large one request is.
    """
    dom = forecast_domains(requests, models, terms)
    by_request = Window.partitionBy("request_id")
    zones = dom.where(F.col("field") == "zone").select(
        "request_id",
        "model_id",
        F.col("value").alias("zone"),
        F.row_number().over(by_request.orderBy(F.col("value").asc_nulls_first())).alias("z_rank"),
        F.count(F.lit(1)).over(by_request).alias("n_zones"),
    )
    kinds = requests.join(_model_kinds(models), "model_id", "inner").select("request_id", "model_id", "model_kind")
    no_group = kinds.where(F.col("model_kind") != "conversion").select(
        "request_id", F.lit(None).cast("string").alias("value")
    )
    groups = (
        dom.where(F.col("field") == "product_group")
        .select("request_id", "value")
        .unionByName(no_group)
        .select(
            "request_id",
            F.col("value").alias("product_group"),
            F.row_number().over(by_request.orderBy(F.col("value").asc_nulls_first())).alias("g_rank"),
        )
    )
    bounds = request_bounds(requests).where(F.col("valid") & (F.col("start") <= F.col("end")))
    dates = bounds.select(
        "request_id",
        (F.datediff("end", "start") + 1).alias("n_days"),
        F.posexplode(F.sequence("start", "end")).alias("d_idx", "day"),
    )
    grid = dates.join(zones, "request_id").join(groups, "request_id")
    seq = (
        (F.col("g_rank") - 1) * F.col("n_zones") * F.col("n_days")
        + (F.col("z_rank") - 1) * F.col("n_days")
        + F.col("d_idx")
        + 1
    )
    return grid.select(
        "request_id", seq.cast("long").alias("seq"), "day", "zone", "product_group", "model_id"
    )


def _term_key(field: Column, value: Column) -> Column:
    return F.concat(field, F.lit("="), F.coalesce(value, F.lit("\0")))


def add_day_weight(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """``rows`` of ``model_id, day`` with calendar columns, ``day_weight`` and ``day_unseen``.

    The weight sums the day's calendar terms; values without a term add 0 and are counted.
    A model's calendar terms are few, so each row gets them as one map.
    """
    calendar = (
        terms.where(F.col("field").isin(*CALENDAR_FIELDS))
        .dropDuplicates(["model_id", "field", "value"])
        .groupBy("model_id")
        .agg(F.map_from_entries(F.collect_list(F.struct(_term_key(F.col("field"), F.col("value")), "weight"))).alias("_terms"))
    )
    found = [F.try_element_at("_terms", _term_key(F.lit(f), F.col(f).cast("string"))) for f in CALENDAR_FIELDS]
    dated = rows.select("*", *calendar_columns("day")).join(calendar, "model_id", "left")
    return dated.select(
        *[c for c in dated.columns if c != "_terms"],
        sum((F.coalesce(w, F.lit(0.0)) for w in found), F.lit(0.0)).alias("day_weight"),
        sum((w.isNull().cast("int") for w in found), F.lit(0)).alias("day_unseen"),
    )


def add_value_weight(rows: DataFrame, terms: DataFrame, field: str) -> DataFrame:
    """``rows`` with ``{field}_weight``, the weight of the row's value of ``field``; null without a term."""
    own = (
        terms.where(F.col("field") == field)
        .select(F.col("model_id").alias("_model"), F.col("value").alias("_value"), F.col("weight").alias(f"{field}_weight"))
        .dropDuplicates(["_model", "_value"])
    )
    same = (rows["model_id"] == own["_model"]) & rows[field].eqNullSafe(own["_value"])
    return rows.join(own, same, "left").drop("_model", "_value")


def _prediction(model: str) -> Column:
    """The ``score`` with the label transform of the model in the struct ``model`` undone."""
    score = F.col("score")
    return (
        F.when(F.col(f"{model}.label_transform") == "zscore", score * F.col(f"{model}.label_std") + F.col(f"{model}.label_mean"))
        .when(F.col(f"{model}.label_transform") == "log10", F.pow(F.lit(10.0), score))
        .otherwise(score)
    )


def _with_prediction(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``score``, ``prediction`` with the label transform undone, ``n_unseen`` and ``unseen``."""
    m = models.select("model_id", F.struct("kind", "label_transform", "label_mean", "label_std", "intercept", "unseen").alias("_m"))
    grouped = F.col("_m.kind") == "conversion"
    zone, group = F.col("zone_weight"), F.when(grouped, F.col("product_group_weight"))
    score = F.col("_m.intercept") + F.col("day_weight") + F.coalesce(zone, F.lit(0.0)) + F.coalesce(group, F.lit(0.0))
    unseen = F.col("day_unseen") + zone.isNull().cast("int") + (grouped & group.isNull()).cast("int")
    return (
        rows.join(m, "model_id")
        .withColumns({"score": score, "n_unseen": unseen, "unseen": F.col("_m.unseen")})
        .withColumn("prediction", _prediction("_m"))
        .drop("_m", "day_weight", "day_unseen", "zone_weight", "product_group_weight")
    )


def score_rows(rows: DataFrame, models: DataFrame, terms: DataFrame) -> DataFrame:
    """``rows`` of ``model_id, day, zone, product_group`` scored against model term tables.

    Adds the calendar columns, ``score`` = intercept + matching term weights, ``prediction``
    with the label transform undone, ``n_unseen`` = values without a term (they add 0) and
    what the model does with those, ``unseen``.  Rows of unknown models go.
    """
    weighted = add_day_weight(rows, terms)
    for field in ("zone", "product_group"):
        weighted = add_value_weight(weighted, terms, field)
    return _with_prediction(weighted, models)


def _weight_of(known: Column, name: str, wanted: Column) -> Column:
    """The weight of the term whose field ``name`` is ``wanted``; null if there is none."""
    return F.get(F.filter(known, lambda t: t[name] == wanted), F.lit(0))["weight"]


def _asked_values(asked: Column, known: Column) -> Column:
    """The values that a request asks for, sorted, each with its weight (null without a term)."""
    own = F.struct(asked.alias("value"), _weight_of(known, "value", asked).alias("weight"))
    return F.when(asked == ALL, F.sort_array(known)).when(asked.isNotNull(), F.array(own)).otherwise(F.array().cast(_VALUES))


def request_plans(requests: DataFrame, models: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per request with its dates, zones and groups already weighed, and ``reason``.

    ``reason`` says why a request is rejected: its model is unknown, a date is not real, or
    a value has no term in a model whose ``unseen`` is ``'error'``.  It is null for the others.
    """

    def listed(*fields: str) -> Column:
        return F.collect_set(F.when(F.col("field").isin(*fields), F.struct("value", "weight")))

    calendar = F.when(F.col("field").isin(*CALENDAR_FIELDS), F.struct(_term_key(F.col("field"), F.col("value")).alias("key"), "weight"))
    known = terms.groupBy("model_id").agg(
        F.collect_set(calendar).alias("calendar"), listed("zone").alias("zones"), listed("product_group").alias("groups")
    )
    settings = models.select("model_id", F.struct(*[c for c in models.columns if c != "model_id"]).alias("model"))
    asked = with_bounds(requests).join(settings, "model_id", "left").join(known, "model_id", "left")

    def weighed(day: Column) -> Column:
        parts = calendar_columns(day)
        keys = [_term_key(F.lit(f), c.cast("string")) for f, c in zip(CALENDAR_FIELDS, parts, strict=True)]
        found = [_weight_of(F.col("calendar"), "key", key) for key in keys]
        weight = sum((F.coalesce(w, F.lit(0.0)) for w in found), F.lit(0.0))
        unseen = F.greatest(*[w.isNull() for w in found])
        return F.struct(day.alias("day"), *parts, weight.alias("weight"), unseen.alias("unseen"))

    no_group = F.array(F.struct(F.lit(None).cast("string").alias("value"), F.lit(0.0).alias("weight")))
    ordered = F.col("valid") & (F.col("start") <= F.col("end"))
    plans = asked.select(
        "request_id",
        "model",
        "valid",
        F.when(ordered, F.transform(F.sequence("start", "end"), weighed)).alias("days"),
        _asked_values(F.col("zone"), F.col("zones")).alias("zones"),
        F.when(F.col("model.kind") == "conversion", _asked_values(F.col("product_group"), F.col("groups")))
        .otherwise(no_group)
        .alias("groups"),
    )
    unseen = (
        F.exists("days", lambda d: d["unseen"])
        | F.exists("zones", lambda v: v["weight"].isNull())
        | F.exists("groups", lambda v: v["weight"].isNull())
    )
    # A request without dates or values has no row that could miss a term.
    asks = (F.size("days") > 0) & (F.size("zones") > 0) & (F.size("groups") > 0)
    return plans.withColumn(
        "reason",
        F.when(F.col("model").isNull(), "unknown_model")
        .when(~F.col("valid"), "invalid_date")
        .when((F.col("model.unseen") == "error") & asks & unseen, "unseen_value"),
    )


def forecast(requests: DataFrame, models: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Score every grid row of every request; returns ``(rows, rejects)``.

    Dates, zones and groups are weighed on their own before they are crossed, so a grid row
    only adds up three numbers.  Rejected requests build no grid.  ``seq`` is a row's place in
    its request's output order: group, zone, day.
    """
    plans = request_plans(requests, models, terms)
    rejects = plans.where(F.col("reason").isNotNull()).select("request_id", "reason")
    # The dates are dealt out before they are crossed, so that one large request fills many tasks.
    dated = (
        plans.where(F.col("reason").isNull())
        .select("request_id", "model", "zones", "groups", F.size("days").alias("n_days"), F.posexplode("days").alias("d", "date"))
        .repartition("request_id", "d")
    )
    grid = dated.select("*", F.posexplode("groups").alias("g", "group")).select("*", F.posexplode("zones").alias("z", "at"))
    seq = (F.col("g") * F.size("zones") + F.col("z")).cast("long") * F.col("n_days") + F.col("d") + 1
    score = F.col("model.intercept") + F.col("date.weight")
    for part in ("at.weight", "group.weight"):
        score = score + F.coalesce(F.col(part), F.lit(0.0))
    rows = grid.select(
        "request_id",
        seq.alias("seq"),
        "date.day",
        F.col("at.value").alias("zone"),
        F.col("group.value").alias("product_group"),
        *[f"date.{f}" for f in CALENDAR_FIELDS],
        score.alias("score"),
        "model",
    )
    return rows.withColumn("prediction", _prediction("model")).drop("model"), rejects
