"""Page texts and nearest neighbours on small made-up tables."""

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.neighbours import nearest_neighbours
from ledgerflow.llm.pages import extract_main_text, main_text


def test_template_parts_are_dropped(spark):
    page = ("<html><body><div class=top>Our site &amp; more</div><div class=box><h1>Story {0}</h1><p>First &lt;{0}&gt;"
            "<p>second <b>bold</b>\n text<br>{0}</div><div class=comments>Nice {0}</div><div class=end>Call us</div>")
    rows = [(i, f"https://Host.example/{i}", page.format(i), 1) for i in range(12)]
    rows += [(20, None, "<article>One<script>x</script></article><p>other", 1), (21, "bad", None, 1), (22, "http://h/", "", 1)]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, template int")).collect()}
    for i in range(12):
        assert got[i][0] == f"Story {i} First <{i}> second bold text {i}"
    assert got[20] == ("One", 3) and got[21] == ("", 0) and got[22] == ("", 0)


def test_omitted_head_end_and_named_wrappers():
    head = "<html><head><title>T</title><meta charset=utf-8><script>x</script>"
    assert main_text(f"{head}<body><p>Text", None) == "Text"
    assert main_text(f"{head}<div>Text</div>", None) == "Text"
    assert main_text(f"{head}Text", None) == "Text"
    page = ('<div class="content has-sidebar"><article>Story</article><div class=sidebar>Links</div></div>'
            "<div class=comments><article>Nice</article></div>")
    assert main_text(page, None) == "Story"


def test_own_text_in_a_constant_place_is_kept(spark):
    page = "<div class=top>Our site</div><div class=box>Story {0}</div><div class=more>{1}</div>"
    rows = [(i, f"http://h/{i}", page.format(i, "Corrected" if i < 2 else "No corrections")) for i in range(12)]
    article = "<article><h1>Story {0}</h1><p>Same summary</article>"
    rows += [(i, f"http://other/{i}", article.format(i)) for i in range(20, 32)]
    got = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == ({i: f"Story {i} Corrected" if i < 2 else f"Story {i}" for i in range(12)}
                   | {i: f"Story {i} Same summary" for i in range(20, 32)})


def test_names_within_an_article_say_little():
    page = ('<article><h2 id="search-algorithms">Search</h2><h2 id=social-impact>Impact</h2><p class=legal>Law'
            "<div class=ad>Buy</div><div class='box comments'>Nice</div><nav>Menu</nav></article>")
    assert main_text(page, None) == "Search Impact Law"


def test_deep_pages_keep_their_text_and_no_scripts():
    deep = "<div>" * 3000 + "Inner<script>x</script><nav>Menu</nav> <b>text</b>" + "</div>" * 3000 + "After"
    assert main_text(f"<article>Before{deep}</article>", None) == "Before Inner text After"
    assert main_text("<span>" * 3000 + "Text", None) == "Text"


def test_pages_without_a_host_share_no_template(spark):
    rows = [(i, url, f"<div><h1>Story {i}</h1><p>Same line</p></div>") for i, url in enumerate(["page", "/a/b", "http:///x", None] * 3)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i} Same line" for i in range(12)}
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16))
    vectors[700:760] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0]), (9005, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:10]
        hits += len(set(best) & set(found.vec_id))
        assert found.sort_values("rank")["rank"].tolist() == list(range(1, 11))
        assert np.allclose(found.score, vectors[found.vec_id] @ vectors[query])
    assert got.query_id.nunique() == 75 and hits >= 0.9 * 750
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_long_vectors_at_a_moderate_angle_are_found(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 16))
    vectors *= (rng.lognormal(sigma=1, size=4000) / np.linalg.norm(vectors, axis=1))[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table.coalesce(1), F.col("vec_id") % 40 == 0, k=10).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & set(found.vec_id))
    assert hits >= 0.9 * 1000
