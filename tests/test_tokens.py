import pytest

from ledgerflow.functions.tokens import split_tokens
from ledgerflow.plans import tokens
from tests.helpers import assert_matches_sql, duck

DIRS = ["sf001", "odd_dir"]


def test_split_matches_java_split(spark):
    cases = [
        ("a,b,a", ["a", "b", "a"]),
        ("a,,b", ["a", "", "b"]),
        ("a,b,,", ["a", "b"]),
        (",a", ["", "a"]),
        (",", []),
        (",,,", []),
        ("", [""]),
        ("a, A", ["a", " A"]),
        ("a,b\r", ["a", "b\r"]),
        ("a,\r", ["a", "\r"]),
        ("café,café", ["café", "café"]),
        (None, None),
    ]
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(cases)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", split_tokens("line").alias("t")).collect()}
    for i, (_, expected) in enumerate(cases):
        assert got[i] == expected, cases[i]


@pytest.mark.parametrize("which", DIRS)
@pytest.mark.parametrize(
    "job, sql, key",
    [
        (tokens.tokenize_lines, tokens.TOKENIZE_SQL, ["line_id", "position"]),
        (tokens.token_counts, tokens.TOKEN_COUNTS_SQL, ["token"]),
        (tokens.window_word_count, tokens.WINDOW_WORD_COUNT_SQL, ["window_start", "word"]),
        (tokens.top_tokens_hourly, tokens.TOP_TOKENS_HOURLY_SQL, ["hour", "rank"]),
    ],
)
def test_token_jobs_match_sql(spark, request, which, job, sql, key):
    d = request.getfixturevalue(which)
    assert_matches_sql(job(spark, d), d, sql, key)


@pytest.mark.parametrize("which", DIRS)
def test_tokenize_round_trip(spark, request, which):
    """Joining a line's tokens with ',' gives the line without trailing commas."""
    d = request.getfixturevalue(which)
    toks = tokens.tokenize_lines(spark, d).toPandas()
    rebuilt = toks.sort_values(["line_id", "position"]).groupby("line_id")["token"].agg(",".join)
    lines = duck(d).execute(
        "SELECT DISTINCT line_id, line FROM text_lines WHERE line IS NOT NULL "
        "AND NOT (length(line) > 0 AND length(rtrim(line, ',')) = 0)").df().set_index("line_id")["line"]
    assert len(rebuilt) == len(lines)
    for line_id, line in lines.items():
        assert rebuilt[line_id] == line.rstrip(",")


@pytest.mark.parametrize("which", DIRS)
def test_distinct_tokens_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    got = tokens.approx_distinct_tokens_hourly(spark, d).toPandas().set_index("hour")["n_distinct"]
    exact = duck(d).execute(
        f"SELECT date_trunc('hour', arrival_ts AT TIME ZONE 'UTC') AS hour, count(DISTINCT token) AS n "
        f"FROM ({tokens._TOKENS_SQL}) t GROUP BY 1").df().set_index("hour")["n"]
    assert len(got) == len(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n


@pytest.mark.parametrize("which", DIRS)
def test_heavy_tokens_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    got = tokens.approx_heavy_tokens(spark, d).toPandas().set_index("token")["est_count"]
    exact = duck(d).execute(tokens.TOKEN_COUNTS_SQL).df().set_index("token")["count"]
    total = exact.sum()
    must = set(exact[exact >= 0.01 * total].index)
    never = set(exact[exact < 0.009 * total].index)
    assert must <= set(got.index)
    assert not (set(got.index) & never)
    for t, est in got.items():
        assert abs(est - exact[t]) <= 0.1 * exact[t]
