"""URL verdicts and credential spans against plain Python versions."""

import hashlib
import re
import time

import pytest

from tillroll.llm.credentials import credential_report, redact_credentials, with_credentials
from tillroll.llm.url_filter import RULES, judge_urls

URLS = [
    None, "", "no scheme", "http://", "http://A.Example.NET", "http://a.example.net/en/1", "http://a.example.net/en", "http://net/x?y://z",
    "https://xnet/1", "https://www.Example.com/de/5?a=/en/", "https://example.org/fr/ü#/", "https://example.org/FR/1", "x://y.org?/fr/", "http://a.org/fr/1://2",
]


def plain_verdict(url):
    rest = url.partition("://")[2] if url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [r for r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return host, path, max(fitting, key=len, default=None)


def test_rules_and_templates(spark):
    junk = "<p>" + "x1 | 22 | " * 40
    learned = [f"http://www.junk.example.com/en/{i}" for i in range(9)] + [f"http://good.example.com/{lang}/{i}" for i in range(9) for lang in ("de", "en")]
    urls = URLS + learned
    html = [junk if url and "junk" in url else None for url in urls]
    pages = spark.createDataFrame([(i, url, "x", html[i]) for i, url in enumerate(urls)] + [(3, "", "repeated id", "")], "page_id long, url string, host string, html string")
    found = judge_urls(pages, RULES).collect()
    assert len(found) == len(urls) + 1
    for row in found:
        host, path, rule = plain_verdict(urls[row.page_id] if row.page_id != 3 else "")
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (RULES[rule] if rule else "block" if "junk" in host else "allow")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_pages_are_judged_by_the_html_of_their_siblings(spark):
    # Made-up pages: running text, junk, and pages that tell nothing.
    prose = "<script>var t = 1</script><p>" + " ".join(f"word{c}{d}," for c in "abcdefgh" for d in "klmnop")
    junk, empty = "<p>" + "x1 | 22 | " * 40, "<p>"
    pages = [
        *[(f"http://a.example.com/offers/{name}", html, "block") for name, html in (("one", junk), ("two", junk), ("three", empty), ("four", None))],
        *[(f"http://a.example.com/news/{name}", html, "allow") for name, html in (("one", prose), ("two", prose), ("three", empty))],
        *[(f"http://b.example.com/{i}", junk if i == 1 else prose, "allow") for i in range(9)],
        ("http://c.example.com/x/one", junk, "block"), ("http://c.example.com/x/two", empty, "allow"), ("http://casino.example.com/1", prose, "allow"),
    ]
    found = judge_urls(spark.createDataFrame([(i, url, html) for i, (url, html, _) in enumerate(pages)], "page_id long, url string, html string"), RULES)
    assert {row.page_id: row.verdict for row in found.collect()} == {i: verdict for i, (_, _, verdict) in enumerate(pages)}


# Made-up credentials.
TEXTS = {
    1: None, 2: "", 3: "clean text about a token of esteem",
    4: 'password = "hunter2hunter2" and PASSWD:short secret=abc; api_key: \'a.b-c_d/e=\' ünï token = ' + "ab12" * 10,
    5: "AKIA" + "A1" * 8 + " AKIASHORT " + "0f" * 12 + " " + "0f" * 11 + 'secret=token": abcdefgh',
    6: "login: alice at https://store.example.com/a with " + "aB3" * 12,
    7: "a key without company " + "aB3" * 12,
    8: "login: alice at https://store.example.com/a " + "far away " * 100 + "aB3" * 12,
    9: "🙂 token=" + "x" * 50_000 + " é " + "deadbeef" * 4 + "\n" * 3 + "tokens token=abcdef",
}


def plain_spans(text):
    patterns = {"assign": r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    found = []
    for order, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text, re.IGNORECASE | re.ASCII if kind == "assign" else 0):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [span for _, _, span in sorted(found)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*TEXTS.items(), (4, TEXTS[4])], "doc_id long, text string").selectExpr("*", "'clash' as credentials", "0L as n_chars")


def test_spans_equal_a_plain_scan(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = credential_report(spark, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        spans = plain_spans(TEXTS[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s.startswith(kind) for s in spans) for kind in ("assign", "access", "hex"))
        added = [span.split(":")[0] for span in row.spans.split(",") if span and span not in spans]
        assert added == (["name", "endpoint", "key"] if row.doc_id == 6 else [])


def test_redaction_leaves_no_credential(docs):
    clean = redact_credentials(docs)
    assert clean.columns == docs.columns
    texts = {row.doc_id: row.text for row in clean.collect()}
    assert texts[3] == TEXTS[3] and texts[1] is None and texts[7] == TEXTS[7]
    assert texts[6] == "[credential] at [credential] with [credential]"
    assert with_credentials(clean, "left").where("size(left) > 0").count() == 0
    assert redact_credentials(docs.limit(0)).count() == 0


# Made-up credentials.
ACCESS_ID, SECRET = "AKIA" + "B2" * 8, "wX7/aB3dE+" * 4


def redacted(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row.text for row in redact_credentials(docs).orderBy("doc_id").collect()]


def test_secrets_right_after_an_equals_sign(spark):
    settings = "AWS_ACCESS_KEY_ID={}\nAWS_SECRET_ACCESS_KEY={}\nAWS_ENDPOINT_URL={}"
    login = "LOGIN=alice;SECRET_KEY={};URL={}"
    url, gone = "https://store.example.com/a", "[credential]"
    found = redacted(spark, settings.format(ACCESS_ID, SECRET, url), login.format(SECRET + "==", url))
    assert found == [settings.format(gone, gone, gone), "[credential];SECRET_KEY=[credential];URL=[credential]"]


def test_an_access_id_and_its_secret_need_no_endpoint(spark):
    pair, login = f"[default]\naws_access_key_id = {ACCESS_ID}\naws_secret_access_key = {SECRET}", f"login: alice {SECRET}"
    apart, long_id = f"{ACCESS_ID} {'far away ' * 100}{SECRET}", ACCESS_ID * 2
    gone = "[credential]"
    assert redacted(spark, pair, login, apart, long_id) == [
        pair.replace(ACCESS_ID, gone).replace(SECRET, gone), login, apart.replace(ACCESS_ID, gone), gone
    ]
    assert with_credentials(spark.createDataFrame([(1, long_id)], "doc_id long, text string")).where("size(credentials) = 1").count() == 1


def test_work_on_a_text_of_many_matches_grows_in_proportion(spark):
    # Made-up checksums, one a line.
    def seconds(lines: int) -> float:
        text = "".join(f"{hashlib.sha256(str(i).encode()).hexdigest()}  é{i}\n" for i in range(lines))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        started = time.monotonic()
        found = redact_credentials(docs).first().text
        assert found == "".join(f"[credential]  é{i}\n" for i in range(lines))
        return time.monotonic() - started

    seconds(50)
    assert seconds(40_000) < 60
