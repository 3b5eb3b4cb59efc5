import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagflow.operators import presence

ZONES = st.sampled_from([None, "TV", "Audio", "Café Corner"])
GROUPS = st.sampled_from([None, "g1", "g2"])
BASE = dt.datetime(2023, 12, 25)


@st.composite
def lifecycles(draw):
    # Lifecycles made up for the test: random spans (one day to years), null keys.
    n = draw(st.integers(min_value=1, max_value=25))
    rows = []
    for i in range(n):
        start = BASE + dt.timedelta(days=draw(st.integers(0, 40)), hours=draw(st.integers(0, 23)))
        span = draw(st.sampled_from([0, 0, 1, 3, 10, 400]))
        end = start + dt.timedelta(days=span, hours=draw(st.integers(0, 23)))
        rows.append((f"T{i}", start, end, draw(ZONES), draw(GROUPS), draw(st.integers(0, 1))))
    return rows


def expand(rows, include_zero):
    present, sold = {}, {}
    for _, first, last, zone, group, s in rows:
        d = first.date()
        while d <= last.date():
            present[(d, zone, group)] = present.get((d, zone, group), 0) + 1
            d += dt.timedelta(days=1)
        if s:
            k = (last.date(), zone, group)
            sold[k] = sold.get(k, 0) + 1
    keys = present if include_zero else sold
    return {k: (sold.get(k, 0), present[k]) for k in keys}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=lifecycles(), include_zero=st.booleans())
def test_sweep_equals_expansion(spark, rows, include_zero):
    df = spark.createDataFrame(
        rows, "serial string, first_ts timestamp_ntz, last_ts timestamp_ntz, zone string, product_group string, sold int"
    )
    got = {
        (r["day"], r["zone"], r["product_group"]): (r["n_sold"], r["n_present"])
        for r in presence.conversion_rate(df, include_zero=include_zero).collect()
    }
    assert got == expand(rows, include_zero)
    pres = {(r["day"], r["zone"], r["product_group"]): r["n_present"] for r in presence.daily_presence(df).collect()}
    assert pres == {k: v[1] for k, v in expand(rows, True).items()}


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=lifecycles())
def test_results_do_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(
        rows, "serial string, first_ts timestamp_ntz, last_ts timestamp_ntz, zone string, product_group string, sold int"
    )
    a = presence.conversion_rate(df, include_zero=True)
    b = presence.conversion_rate(df.repartition(3), include_zero=True)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
