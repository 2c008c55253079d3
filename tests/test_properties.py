"""Station-day measures against a plain-Python statement of the rules, on random readings.

The readings are made up by hypothesis: odd flags (NULL, '', a blank, a
letter), NULL values, repeated rows, other elements and trailing blanks.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meteoform.operators import measures as m
from meteoform.sources.loads import load_readings

SCHEMA = ("id string, date int, element string, value int, m_flag string, q_flag string, "
          "s_flag string, obs_time string, source_file string")

reading = st.tuples(
    st.sampled_from(["AAW00000001", "AAW00000002", "AAW00000002 "]),
    st.sampled_from([20201231, 20210101, 20210102]),
    st.sampled_from(["TMIN", "TMAX", "TAVG", "TMAX ", "TOBS", "PRCP", "tmax"]),
    st.one_of(st.none(), st.integers(-400, 400)),
    st.none(),
    st.sampled_from([None, None, None, "", " ", "X"]),
    st.just("S"),
    st.none(),
    st.sampled_from(["2020.csv", "2021.csv"]),
)


def expected(rows):
    groups: dict[tuple, dict[str, list[int]]] = {}
    for code, date, element, value, _m, flag, _s, _o, source in rows:
        element = element.rstrip(" ")
        if flag is not None or element not in ("TMIN", "TMAX", "TAVG"):
            continue
        per = groups.setdefault((source[:4], code.rstrip(" "), date), {"TMIN": [], "TMAX": [], "TAVG": []})
        if value is not None:
            per[element].append(value)
    out = []
    for (year, code, date), per in groups.items():
        n, x, a = (max(per[e]) if per[e] else None for e in ("TMIN", "TMAX", "TAVG"))
        lo = next((v for v in (n, a, x) if v is not None), None)
        hi = next((v for v in (x, a, n) if v is not None), None)
        if a is not None:
            mean = a
        elif lo is None or hi is None:
            mean = None
        else:
            mean = int((lo + hi) / 2)
        out.append((year, code, date, lo, hi, mean))
    return sorted(out, key=str)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, max_size=40), st.integers(1, 4))
def test_measures_follow_the_rules_in_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = sorted(map(tuple, m.station_day_measures(load_readings(m.temperature_candidates(df))).collect()),
                 key=str)
    assert got == expected(rows)
