"""Golden cases for the column functions, odd inputs included."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tidepool.functions import reports as R
from tidepool.functions.text import render_compact, render_named, split_whitespace
from tidepool.functions.timefmt import hour_bucket
from tidepool.functions.utf8 import decode_utf8, is_wellformed_utf8

TOKENS = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb\r\nc", ["a", "b", "", "c"]),
    ("A a, a", ["A", "a,", "a"]),
    ("a\u000bb", ["a", "b"]),
    ("a\u00a0b", ["a\u00a0b"]),  # no-break space is not a separator
    ("你好\u3000世界 x", ["你好\u3000世界", "x"]),  # nor is the ideographic space
    ("a\fb\u0085", ["a", "b\u0085"]),
    ("x \u0085", ["x", "\u0085"]),
    (None, None),
]


def test_split_whitespace(spark):
    df = spark.createDataFrame([(s,) for s, _ in TOKENS], "v string")
    got = [r[0] for r in df.select(split_whitespace(F.col("v"))).collect()]
    assert got == [t for _, t in TOKENS]


# Report lines: (input, separated, terminated).  Labels are made up for the test.
REPORTS = [
    ("id:1\tname:bob", "1\tbob", "1\tbob\t"),
    ("t:12:30:45", "12:30:45", "12:30:45\t"),
    ("12:30:45", "30:45", "30:45\t"),
    ("http://h/p", "//h/p", "//h/p\t"),
    ("plain\tk:v", "plain\tv", "plain\tv\t"),
    ("a:1\t\tb:2", "1\t\t2", "1\t\t2\t"),
    ("a:1\t\t", "1", "1\t"),
    ("a:1\tb:", "1\t", "1\t\t"),
    ("\ta:1", "\t1", "\t1\t"),
    (":v", "v", "v\t"),
    ("k: v ", " v ", " v \t"),
    ("", "", "\t"),
    ("\t\t", "", ""),
    ("名\uff1a值", "名\uff1a值", "名\uff1a值\t"),  # a full-width colon is not a colon
    ("a:1\nb:2", "1\nb:2", "1\nb:2\t"),
    ("a:1\r\t b:x:y\r", "1\r\tx:y\r", "1\r\tx:y\r\t"),
    (None, None, None),
]


def test_clean_reports(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in REPORTS], "v string")
    got = df.select(R.clean_separated(F.col("v")), R.clean_terminated(F.col("v")),
                    F.array_join(R.clean_fields(F.col("v")), "\t")).collect()
    assert [r[0] for r in got] == [s for _, s, _ in REPORTS]
    assert [r[1] for r in got] == [t for _, _, t in REPORTS]
    # The regular-expression form equals split, strip and join.
    assert [r[2] for r in got] == [s for _, s, _ in REPORTS]


def test_labels(spark):
    df = spark.createDataFrame([("12:30:45",), ("plain",), ("a\uff1ab",), (":x",), ("",)], "f string")
    got = df.select(R.label_of(F.col("f")), R.strip_label(F.col("f"))).collect()
    assert [tuple(r) for r in got] == [("12", "30:45"), (None, "plain"), (None, "a\uff1ab"), ("", "x"), (None, "")]


BUCKETS = [
    ("a\tb\tc\td\te\t1704153599999\t", "2024-01-01"),
    ("a\tb\tc\td\te\t1704153600000\textra\t", "2024-01-02"),
    ("\t\t\t\t\t0", "1970-01-01"),
    ("a\tb\tc\td\te\t-1", "1969-12-31"),
    ("a\tb", "invalid"),
    ("a\tb\tc\td\te\tabc", "invalid"),
    ("a\tb\tc\td\te\t 12", "invalid"),
    ("a\tb\tc\td\te\t9223372036854775807", "invalid"),
    ("a\tb\tc\td\te\t+1704153600000", "2024-01-02"),
    ("a\tb\tc\td\te\t1704153600000\n", "invalid"),
    ("a\tb\tc\td\te\t-62135596800000", "0001-01-01"),
    ("a\tb\tc\td\te\t-62135596800001", "invalid"),
    ("a\tb\tc\td\te\t253402300799999", "9999-12-31"),
    ("a\tb\tc\td\te\t\uff11\uff12", "invalid"),  # full-width digits
]


def test_event_date_bucket(spark):
    df = spark.createDataFrame([(s,) for s, _ in BUCKETS], "v string")
    got = [r[0] for r in df.select(R.event_date_bucket(F.col("v"))).collect()]
    assert got == [b for _, b in BUCKETS]


def test_hour_bucket_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1704153599999,)], "ms long").select(F.timestamp_millis("ms").alias("ts"))
        got = df.select(hour_bucket(F.col("ts")), hour_bucket(F.col("ts"), "Asia/Shanghai"),
                        hour_bucket(F.col("ts"), "+08:00")).first()
        assert tuple(got) == ("2024-01-01--23", "2024-01-02--07", "2024-01-02--07")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_structured_fields(spark):
    line = "id:42\tstation:st00001\t  ok \tscore:1e3\tnote:x: y\ttime:1704153600000\tseq:5\tack"
    df = spark.createDataFrame([(line,), ("id:-1\ts\tFAIL\t+7.50\tn",), ("\t\t",)], "v string")
    rows = df.select(*R.structured(F.col("v"))).collect()
    r = rows[0]
    assert (r.report_id, r.station, r.status, r.score, r.note) == (42, "st00001", "ok", None, "x: y")
    assert r.extra == ["5", "ack"]
    assert rows[1].report_id is None and rows[1].score == 7.5 and rows[1].event_time is None
    assert rows[1].extra == []
    assert rows[2].station is None and rows[2].extra == []


def test_render(spark):
    df = spark.createDataFrame([("a", 2), ("it's", 10)], "w string, c long")
    got = df.select(render_compact("w", "c"), render_named("w", "c")).collect()
    assert tuple(got[0]) == ("WordWithCount(a,2)", "WordWithCount{word='a', count=2}")
    assert tuple(got[1]) == ("WordWithCount(it's,10)", "WordWithCount{word='it's', count=10}")


def test_decode_utf8(spark):
    vals = [bytearray(b"a b"), bytearray("你".encode()), bytearray(b"a\xffb"), bytearray(b"\xf0\x90\x80a"),
            bytearray(b"\xed\xa0\x80"), bytearray(b""), None]
    df = spark.createDataFrame([(v,) for v in vals], "v binary")
    got = df.select(decode_utf8("v"), is_wellformed_utf8("v")).collect()
    for (s, ok), v in zip(got, vals):
        if v is None:
            assert s is None and ok is None
            continue
        assert s == bytes(v).decode("utf-8", "replace")
        try:
            bytes(v).decode("utf-8")
            assert ok
        except UnicodeDecodeError:
            assert not ok


def _java_split_ws(s: str) -> list[str]:
    """Whitespace split with the JVM's trailing-empty rule, written plainly."""
    ws = " \t\n\u000b\f\r"
    parts, cur = [], ""
    for ch in s:
        if ch in ws:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if s and parts == [""]:
        return []
    return parts


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\u000b\f\r\u00a0\u3000ab:\u00e9", max_size=12), min_size=1, max_size=8))
def test_split_whitespace_property(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "v string")
    got = [r[0] for r in df.select(split_whitespace(F.col("v"))).collect()]
    assert got == [_java_split_ws(s) for s in lines]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="\t:\uff1aab\n\r 1", max_size=14), min_size=1, max_size=8))
def test_clean_forms_agree_property(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "v string")
    got = df.select(R.clean_separated(F.col("v")), R.clean_fields(F.col("v")),
                    F.transform(R.split_fields(F.col("v")), R.strip_label)).collect()
    for (a, b, c), s in zip(got, lines):
        fields = s.rstrip("\t").split("\t") if s.rstrip("\t") or not s else []
        cleaned = [f.split(":", 1)[1] if ":" in f else f for f in fields]
        assert a == "\t".join(cleaned)
        assert b == c == cleaned
