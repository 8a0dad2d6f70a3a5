"""Detection rules that cannot be computed for some or all rows. The rules and profiles are made up for these tests."""

import pytest

from gatewatch import config
from gatewatch.operators import rules as R

GOOD = "requests > 5"
WRAPS = "requests = 9 and requests * 9223372036854775807 > 0"  # whole numbers wrap around when they overflow
RULES = [
    ("failures / successes > 3", True),
    ("ip = 5", True),
    ("cast(ip as int) > 1", True),
    ("element_at(array(requests), 2) = 1", True),
    ("requests % successes = 0", True),
    ("to_date(ip) > date'2000-01-01'", True),
    (WRAPS, True),
    ("ip rlike '('", False),
    ("raise_error('stop')", False),
    ("assert_true(requests < 0) is null", False),
    ("no_such_column > 1", False),
    ("requests", False),
    ("count(*) > 1", False),
]


@pytest.mark.parametrize("predicate,valid", RULES)
def test_a_rule_that_fails_leaves_the_others_in_force(spark, predicate, valid):
    profiles = spark.createDataFrame(
        [("10.0.0.1", 9, 0, 9, 100.0, False), ("x", 3, 2, 1, 33.33, False)],
        "ip string, requests bigint, successes bigint, failures bigint, failure_pct double, allowlisted boolean",
    ).selectExpr("timestamp_ntz'2026-03-02 00:00:00' as window_start", "*")
    table = spark.createDataFrame(
        [(config.LOGIN, "block", None, 1, predicate), (config.LOGIN, "block", 30, 2, GOOD)],
        "topic string, action string, window_seconds int, priority int, predicate string",
    )
    assert {r.predicate: r.valid for r in R.validate_rules(table).collect()} == {predicate: valid, GOOD: True}
    chosen = R.select_rules(table, config.LOGIN, "block", 30)
    hits = {r.ip: r.rule for r in R.apply_rules(profiles, chosen, 30, "block").collect()}
    assert hits == {"10.0.0.1": predicate if predicate == WRAPS else GOOD}
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_a_quotient_by_zero_is_false_but_others_still_count(spark):
    rows = [("a", 0, 9), ("b", 2, 9), ("c", 9, 2)]
    profiles = spark.createDataFrame(rows, "ip string, successes bigint, failures bigint").selectExpr(
        "timestamp_ntz'2026-03-02 00:00:00' as window_start", "*", "false as allowlisted")
    rule = R.Rule(config.LOGIN, "block", None, 1, "failures / successes > 3")
    assert [r.ip for r in R.apply_rules(profiles, [rule], 30, "block").collect()] == ["b"]
