import datetime
import random

from lakeprep.llm.url_filter import flag_blocked_captures, build_validity_intervals
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, utc_datetime, get_physical_plan

CHANGES_SCHEMA = "pattern string, action string, effective_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def timestamp_for_day(day: float) -> datetime.datetime:
    return utc_datetime("2024-01-01") + datetime.timedelta(days=day)


def test_builds_validity_intervals_from_changes(spark):
    changes = [
        ("a.test", "block", timestamp_for_day(0)),
        ("https://A.test/", "BLOCK", timestamp_for_day(0)),
        ("a.test", "remove", timestamp_for_day(0)),
        ("a.test", "remove", timestamp_for_day(100)),
        ("a.test", "allow", timestamp_for_day(200)),
        *[
            (None, "block", timestamp_for_day(1)),
            ("", "block", timestamp_for_day(1)),
            ("b.test", "ban", timestamp_for_day(1)),
        ],
        *[("b.test", None, timestamp_for_day(1)), ("b.test", "block", None)],
    ]
    assert_same_rows(
        build_validity_intervals(make_df(spark, CHANGES_SCHEMA, changes)),
        [
            ("a.test", "block", timestamp_for_day(0), timestamp_for_day(100)),
            ("a.test", "allow", timestamp_for_day(200), None),
        ],
    )


def test_matching_respects_time_host_and_path_boundaries(spark):
    changes = [
        ("bad.test", "block", timestamp_for_day(10)),
        ("bad.test", "remove", timestamp_for_day(20)),
    ]
    changes += [("ok.test/ads", "block", timestamp_for_day(0))]
    microsecond = datetime.timedelta(microseconds=1)
    expected = [
        ("http://bad.test/", timestamp_for_day(10) - microsecond, False),
        ("http://bad.test/", timestamp_for_day(10), True),
        ("http://bad.test/", timestamp_for_day(10), True),
        (
            "HTTPS://user@WWW.Bad.Test.:8080?x=/y",
            timestamp_for_day(20) - microsecond,
            True,
        ),
        ("http://bad.test/", timestamp_for_day(20), False),
        ("http://bad.test/", None, False),
        ("http://notbad.test/bad.test", timestamp_for_day(15), False),
        ("http://bad.test@ok.test/", timestamp_for_day(15), False),
        ("ok.test//ads/1#top", timestamp_for_day(9999), True),
        ("http://ok.test/ads", None, True),
        ("http://ok.test/adsense", timestamp_for_day(15), False),
        (
            "http://" + "x." * 20_000 + "bad.test" + "/y" * 20_000,
            timestamp_for_day(15),
            True,
        ),
        *[
            (url, timestamp_for_day(15), False)
            for url in (None, "", "://", "http://[::1]/")
        ],
    ]
    captures = make_df(spark, CAPTURES_SCHEMA, [row[:2] for row in expected])
    captures = with_conflicting_columns(captures, "time", "blocked")
    flagged_df = flag_blocked_captures(
        captures, make_df(spark, CHANGES_SCHEMA, changes)
    )
    assert_same_rows(flagged_df.select("url", "fetched_at", "blocked"), expected)
    assert "Python" not in get_physical_plan(
        flagged_df
    ) and "NestedLoop" not in get_physical_plan(flagged_df)


def test_flags_match_changelog_replay_for_each_capture(spark):
    rng = random.Random(0)
    patterns = ["test", "test/x", "a.test", "a.test/x", "a.test/x/y", "b.a.test"]
    actions = ["block", "allow", "remove"]
    changes = [
        (rng.choice(patterns), rng.choice(actions), timestamp_for_day(day))
        for day in range(0, 400, 7)
    ]
    hosts = ["a.test", "b.a.test", "c.test"]
    paths = ["", "/x", "/x/y/z", "/y"]
    days = rng.choices(range(-9, 450), k=300)
    fetches = [
        (rng.choice(hosts), rng.choice(paths), timestamp_for_day(day)) for day in days
    ]

    def evaluate_rules(host: str, path: str, fetched_at: datetime.datetime) -> tuple:
        rules = {
            pattern: (action, effective_at)
            for pattern, action, effective_at in changes
            if effective_at <= fetched_at
        }
        for pattern in reversed(patterns):
            domain, _, prefix = pattern.partition("/")
            is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"/{prefix}"
            )
            action, effective_at = rules.get(pattern, ("remove", None))
            if is_match and action != "remove":
                return action == "block", pattern, effective_at
        return False, None, None

    captures = make_df(
        spark,
        CAPTURES_SCHEMA,
        [(host + path, fetched_at) for host, path, fetched_at in fetches],
    )
    assert_same_rows(
        flag_blocked_captures(captures, make_df(spark, CHANGES_SCHEMA, changes)),
        [
            (host + path, fetched_at, *evaluate_rules(host, path, fetched_at))
            for host, path, fetched_at in fetches
        ],
    )


def test_empty_blocklist_blocks_nothing_and_empty_captures_return_no_rows(spark):
    captures = [("a.test", timestamp_for_day(1))]
    changes = [("a.test", "block", timestamp_for_day(0))]
    flagged_df = flag_blocked_captures(
        make_df(spark, CAPTURES_SCHEMA, captures), make_df(spark, CHANGES_SCHEMA, [])
    )
    assert_same_rows(flagged_df, [("a.test", timestamp_for_day(1), False, None, None)])
    assert flag_blocked_captures(
        make_df(spark, CAPTURES_SCHEMA, []), make_df(spark, CHANGES_SCHEMA, changes)
    ).isEmpty()
