import gzip
import random

from keyline.llm import main_text, url_filter, warc


def test_main_text_leaves_out_what_surrounds_an_article(spark):
    page = (
        "<html><head><title>x</title><script>var a='</p>';</script></head><body><header><a href=/>Site</a></header><nav><ul><li><a href=/a>A</a></ul></nav>"
        '<div class="cookie-notice">We use cookies.</div><article><h1>Tide &amp; time</h1><p><b>The harbour\n was quiet.<br><p>Nobody, it seems, had slept.</p></article>'
        '<section id="comments"><p>Great post, thanks!</p></section><form><p>Name</p></form><footer>&copy; 2020</footer>'
    )
    rows = [(1, "u", page, 5), (2, None, None, 5), (3, "u", "a < b", 5), (3, "u", "a < b", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    found = sorted((r.page_id, r.text, r.n_chars) for r in main_text.extract(pages).collect())
    text = "Tide & time\n\nThe harbour was quiet.\n\nNobody, it seems, had slept."
    assert found == [(1, text, len(text)), (2, "", 0), (3, "a < b", 5), (3, "a < b", 5)]
    assert main_text.extract(pages.limit(0)).count() == 0


def test_main_text_keeps_all_parts_of_a_nested_article():
    body = "<p>The harbour was quiet, and nobody had slept.</p>" * 9
    page = f'<body><article><header><h1><a href=/1>Tide</a></h1></header><p>A lead.</p><div class="body">{body}</div><ul><li>One more, last point.</li></ul></article><div>Contact</div>'
    text = main_text.main_text(page).split("\n\n")
    assert text == ["Tide", "A lead.", *["The harbour was quiet, and nobody had slept."] * 9, "One more, last point."]
    plain = main_text.main_text(page.replace("article", "div").replace("<header>", "").replace("</header>", ""))
    assert plain.startswith("Tide\n\nA lead.\n\n") and "One more, last point." in plain


def test_main_text_survives_marks_on_its_wrappers():
    text = "The harbour was quiet, and nobody had slept."
    for inner in (f"<article><p>{text}</p></article>", f"<p>{text}</p>", f'<article><div class="entry share"><p>{text}</p></div></article>'):
        for names in ("site has-sidebar", "post comments-open"):
            page = f'<body><div class="{names}">{inner}<div class="sidebar"><p>Read this.</p></div></div>'
            assert main_text.main_text(page) == text
    comments = '<section id="comments">' + "<article><p>Great post, thanks, all of you!</p></article>" * 9 + "</section>"
    assert main_text.main_text(f'<body><div class="post comments-open"><article><p>{text}</p></article>{comments}</div>') == text


def test_main_text_of_unusual_pages():
    text = "The harbour was quiet, and nobody had slept."
    said = "<p>Great post, thanks, all of you!</p>" * 30
    assert main_text.main_text(f"<body><form action=/><article><p>{text}</p></article></form>") == text
    assert main_text.main_text(f"<body><form action=/><p>{text}</p></form>") == text
    assert main_text.main_text(f"<body><article><div><p>{text}</p><ul><li><a href=/1>First source</a></li></ul></div></article>") == f"{text}\n\nFirst source"
    assert main_text.main_text(f'<body><article><h1>Tide</h1><p>{text}</p><div class="comments">{said}</div></article>') == f"Tide\n\n{text}"
    assert main_text.main_text(f'<body><div><p>{text}</p></div><div class="bottom">Copyright 2020, all of us</div>') == text


def test_archives_round_trip(spark, folder):
    # The last two payloads are longer than 16 MiB, so their records are written apart.
    rows = [(1, "http://a/é\n", "same"), (2, None, "same"), (3, "u", None), (4, "u", "ü"), (5, "u", "x" * (17 << 20)), (6, "u", "x" * (17 << 20))]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{folder}/out")
    found = {r.record_id: r for r in warc.read_archives(spark, f"{folder}/out").collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        "<urn:page:1>": ("revisit", "<urn:page:2>", 4), "<urn:page:2>": ("response", None, 4), "<urn:page:3>": ("response", None, 0),
        "<urn:page:4>": ("response", None, 2), "<urn:page:5>": ("revisit", "<urn:page:6>", 17 << 20), "<urn:page:6>": ("response", None, 17 << 20),
    }
    assert found["<urn:page:4>"].payload_digest == warc.digest_of("ü".encode())


def test_pages_with_long_urls_are_read_back(spark, folder):
    # Made-up urls that take 72,000 and 18 million bytes in a header.
    rows = [(1, "http://a/" + "潮" * 8000, "tide"), (2, "http://a/" + "潮" * 2_000_000, "time")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{folder}/out")
    found = warc.read_archives(spark, f"{folder}/out").collect()
    assert sorted((r.record_id, r.payload_bytes, r.problem) for r in found) == [("<urn:page:1>", 4, None), ("<urn:page:2>", 4, None)]


def test_damaged_archives_are_salvaged():
    # Deliberately corrupted archive: cut members, junk bytes, a short block and a changed payload.
    plain = [warc.record(i, None, b"<p>body %d</p>" % i * (i + 1), None) for i in range(9)]
    packed = [gzip.compress(r) for r in plain]
    data = packed[0] + packed[1][:40] + packed[2] + b"junk" + plain[3] + packed[4] + plain[5][:-30] + packed[6] + plain[7].replace(b"body 7", b"b0dy 7") + packed[8]
    rows = list(warc.salvage(data))
    assert [r["record_id"] for r in rows if "record_id" in r] == [f"<urn:page:{i}>" for i in (0, 2, 3, 4, 6, 8)]
    assert [r["length"] for r in rows if "problem" in r] == [40, 4, len(plain[5]) - 30, len(plain[7])]
    assert sum(r["length"] for r in rows) == len(data)


def test_url_rules_and_learnt_verdicts(spark):
    urls = [None, "", "no scheme", "http://A.Example.NET/en/1?x=://", "https://example.net/de/", "http://net/", "http://anet/", "http://x.org/fr/2", "http://x.org/fr", "http://example.com/de/#a", "http://b.example.com?de/"]
    rows = [(i, u, "clash") for i, u in enumerate(urls)] + [(100 + i, f"http://h{i}.{'net/de' if i % 2 else 'org/fr'}/{i}", "clash") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    found = {r.page_id: r for r in url_filter.judge(pages).collect()}
    assert [found[i].rule for i in range(11)] == [None, None, None, "example.net/en/", "net/", "net/", None, "org/fr/", None, "example.com/de/", None]
    assert (found[3].host, found[3].path) == ("a.example.net", "/en/1") and (found[10].host, found[10].path) == ("b.example.com", "")
    assert found[4].verdict == "block" and found[7].verdict == "allow" and {r.verdict for r in found.values()} == {"allow", "block"}
    assert url_filter.judge(pages.limit(0)).count() == 0
    assert {r.verdict for r in url_filter.judge(pages.limit(3)).collect()} == {"allow"}


def test_trees_judge_urls_that_no_rule_covers(spark):
    # Made-up URLs: blocked hosts have long ones full of digits. The rules cover a part of the hosts only.
    rng = random.Random(5)
    urls = [f"http://h{i % 7}.bad{i % 5}.test/{rng.randrange(10**12)}/{rng.randrange(10**9)}?a=1&b={i}" if i % 2 else f"http://www.good{i % 5}.test/news/tide" + "s" * rng.randrange(9) for i in range(400)]
    rules = {f"{name}{k}.test/": verdict for name, verdict in (("bad", "block"), ("good", "allow")) for k in (0, 1, 2)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    unruled = [r for r in url_filter.judge(pages, rules).collect() if r.rule is None]
    assert len(unruled) == 160
    assert sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in unruled) >= 152
