import re

from pyspark.sql import functions as F

from lakeloom.llm.secret_scan import ASSIGN, RULES, Rule, redacted, secret_spans, trigram_query

# Credentials made up for the test.
TEXTS = [
    None,
    "",
    "no secrets, only a password: 12345 and a token",
    "Password = 'hunter22x' and api_key:abcdef APIKEY=\"zzzzzz\"",
    "é𝔘 secret=" + "a1" * 12 + " then " + "0f" * 11,
    "AKIA" + "Z" * 15 + " AKIA" + "Z" * 16 + "AKIA",
    "toKen=short token=longer-value; to\u212aen=abcdefgh pa\u017fsword=abcdefgh",
    "ghp_" + "Q" * 36 + " x" * 400_000 + " " + "deadbeef" * 3,
    "-----BEGIN RSA PRIVATE KEY-----\nMIIabc\n-----END RSA PRIVATE KEY-----",
]


def test_spans_equal_those_of_a_full_scan(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, text string").withColumn("spans", secret_spans("text")).collect()
    for r in rows:
        full = [(m.start(), n, m.end()) for n, rule in enumerate(RULES) for m in re.finditer(rule.pattern, TEXTS[r.i] or "") if len(m[rule.group]) >= rule.least]
        assert [(x.kind, x.start, x.end) for x in r.spans] == [(RULES[n].kind, a, b) for a, n, b in sorted(full)]
    assert [len(r.spans) for r in sorted(rows, key=lambda r: r.i)] == [0, 0, 0, 3, 2, 1, 1, 2, 1]


def test_redaction_replaces_overlapping_spans_once(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string").withColumn("spans", secret_spans("text"))
    clean = [r[0] for r in rows.select(redacted(F.col("text"), F.col("spans"))).collect()]
    assert clean[:3] == TEXTS[:3]
    assert clean[3] == "<assign>' and <assign> <assign>\""
    assert clean[4] == "é𝔘 <assign> then " + "0f" * 11
    assert clean[7] == "<github>" + " x" * 400_000 + " <hex>"


def test_trigram_queries():
    assert trigram_query("abc(de|fg)h?") == [{b"abc", b"bcd", b"cde"}, {b"abc", b"bcd", b"cde", b"deh"}, {b"abc", b"bcf", b"cfg"}, {b"abc", b"bcf", b"cfg", b"fgh"}]
    assert trigram_query(r"[0-9a-f]{24,}") == []
    assert trigram_query("foo|x.z") == []
    assert {b"pas", b"ass", b"ssw", b"swd"} in [q & {b"pas", b"ass", b"ssw", b"swd"} for q in trigram_query(ASSIGN.pattern)]
    assert trigram_query("Key_?s") == [{b"key", b"eys"}, {b"key", b"ey_", b"y_s"}]


def test_encrypted_and_cut_off_keys(spark):
    # Made-up keys.
    line = "MIIEpAIBAAKCAQEA7bq"
    head = "-----BEGIN RSA PRIVATE KEY-----"
    plain = f"{head}\n{line}\n{line}\nshort==\n-----END RSA PRIVATE KEY-----"
    encrypted = f"{head}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n{line}\nab==\n-----END RSA PRIVATE KEY-----"
    cut = f"{head}\n{line}\n{line}"
    texts = [f"see {plain} end", f"see {encrypted} end", f"see {cut} and then nothing-", f"{head} {'A' * 200_000}!"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", secret_spans("text").alias("found")).collect()
    found = {r.text: [r.text[x.start : x.end] for x in r.found if x.kind == "private_key"] for r in rows}
    assert [found[t] for t in texts[:3]] == [[plain], [encrypted], [cut]] and len(found[texts[3]][0]) > 200_000


def test_a_rule_with_a_capital_outside_ascii(spark):
    rule = Rule("own", "CLAVEÑ[0-9]+")
    [row] = spark.createDataFrame([("x CLAVEÑ123",)], "text string").select(secret_spans("text", (rule,)).alias("found")).collect()
    assert [(x.start, x.end) for x in row.found] == [(2, 11)]
