"""Web pages, archives and embeddings against brute force, on small rows made up for the tests."""

import hashlib
import random
import time

import numpy as np
import pytest

from matchmood.llm import embedding_dedup, html_extraction, warc


def test_main_text_of_marked_articles_and_of_templates(spark):
    article = ('<nav>menu</nav><article class="post"><h1>Title</h1><p>one <b>two</b>&amp;three<br>four<p>five'
               '<div id="userComments"><p>nice!</div></article><script>if (a<b) "</p>"</script><footer>end</footer>')
    plain = "<div class='top'>Welcome to our site</div><div class=body><p>story {} of the day<p>more {}</div><div>All rights reserved</div>"
    rows = [(1, "http://a.example/1", article), (2, None, None), (3, "nonsense", "<"), (4, "http://a.example/2", "")]
    rows += [(k, f"http://b.example/{k}", plain.format(k, k * k)) for k in range(10, 20)]
    got = {r.page_id: r.text for r in html_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Title one two&three four five", 2: "", 3: "<", 4: ""} | {k: f"story {k} of the day more {k * k}" for k in range(10, 20)}


def test_constant_text_in_articles_belongs_to_the_template(spark):
    page = "<article id=post-{}><p>Read our terms</p><p>story {} of the day</p><p>more {}</p></article>"
    rows = [(k, f"http://c.example/{k}", page.format(k, k, k * k)) for k in range(10, 20)] + [(k, "http://d.example/", page.format(1, 1, 1)) for k in range(20, 30)]
    got = {r.page_id: r.text for r in html_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"story {k} of the day more {k * k}" for k in range(10, 20)} | dict.fromkeys(range(20, 30), "Read our terms story 1 of the day more 1")


@pytest.mark.parametrize("html", [
    "<div class='layout has-sidebar'><div class=sidebar>links</div><article>the story</article></div>",
    "<div class=no-sidebar><main>the story</main></div>", "<article class='post comments-open'>the story</article><div class=comments><article>nice!</article></div>",
    "<div class=comments-open><p>the story</p><div class=share>send</div></div>"])
def test_names_of_wrappers_exclude_nothing(html):
    assert html_extraction.main_text(html_extraction.parse(html), set()) == "the story"


@pytest.mark.parametrize("html", ["<html><head><title>x</title><meta charset=utf-8><body><article>one<p>two</article>",
                                  "<article>one" + "<div>" * 90 + "</div>" * 90 + "<p>two</p></article>"])
def test_open_heads_and_deep_parts_lose_no_text(html):
    assert html_extraction.main_text(html_extraction.parse(html), set()) == "one two"


def test_tree_matching_skips_what_only_one_page_has():
    a, b = (html_extraction.parse(x) for x in ("<div><ul><li>x</ul><p>t</p></div><hr><p>z</p>", "<div><p>t</p></div><table></table><p>z</p>"))
    size, pairs = html_extraction.align(a, b)
    assert size == 4 and [(x.tag, html_extraction.own_text(y)) for x, y in pairs if html_extraction.own_text(y)] == [("p", "z"), ("p", "t")]


@pytest.mark.parametrize("part", ["<section class='related-work'>the story</section>", "<p class='lead notice-period'>the story</p>", "<p title=it's>the story</p>",
                                  "<p title='a > b' lang=en>the story", "<p>the <math><mi>story</mi></math></p>", "<object-card>the story</object-card>"])
def test_parts_of_an_article_stay(part):
    page = f"<article>{part}<p>isn't over</p><div class='related-posts'>more</div><div class='notice'>stop</div></article>"
    assert html_extraction.main_text(html_extraction.parse(page), set()) == "the story isn't over"


def test_long_tables_are_aligned_quickly_and_fully():
    row = lambda k: "<tr>" + "<td>x</td>" * (1 + k % 3) + "</tr>"
    a, b = (html_extraction.parse(f"<table>{''.join(map(row, ks))}</table>") for ks in (range(1000), [2, *range(1, 1000)]))
    began = time.process_time()
    size, pairs = html_extraction.align(a, b)
    assert size == len(pairs) == 2 + 2 + sum(2 + k % 3 for k in range(1, 1000)) and time.process_time() - began < 1


def brute_force_common(a, b):
    """Size of the largest common tree by trying all pairings of children."""
    first, second = ([x for x in n.items if not isinstance(x, str)] for n in (a, b))

    def best(i, j):
        if i == len(first) or j == len(second):
            return 0
        both = brute_force_common(first[i], second[j]) + best(i + 1, j + 1) if first[i].tag == second[j].tag else 0
        return max(both, best(i + 1, j), best(i, j + 1))

    return 1 + best(0, 0)


def test_tree_matching_finds_the_largest_common_tree():
    rng = random.Random(3)

    def page(depth):
        return "".join(f"<{tag}>{page(depth - 1) if depth else 'x'}</{tag}>" for tag in rng.choices(["div", "ul", "section"], k=rng.randint(0, 4)))

    for _ in range(60):
        a, b = html_extraction.parse(page(2)), html_extraction.parse(page(2))
        size, pairs = html_extraction.align(a, b)
        assert size == len(pairs) == brute_force_common(a, b) and all(x.tag == y.tag for x, y in pairs)


def test_archives_give_back_every_page(spark, scratch):
    long = "<p>é</p>" * 300
    rows = [(1, "http://a/ b", long), (7, None, long), (5, "http://c", long), (8, "http://d", "short"), (9, "http://e", "short"), (10, "http://f", None), (11, "http://g", "")]
    index = warc.write_bundles(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), f"{scratch}/bundles")
    got = {r.page_id: r for r in warc.read_bundles(index).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert got[page].refers_to == (7 if page in (1, 5) else None) and got[page].record_type == ("revisit" if page in (1, 5) else "response")
    row = index.where("page_id = 7").first()
    fields, payload = warc.read_record(row.path, row.frame_at, row.offset, row.length)
    assert fields["WARC-Record-ID"] == "<urn:page:7>" and payload == long.encode()


@pytest.mark.parametrize("slice_rows", [8192, 30])
def test_near_vectors_are_linked_as_by_brute_force(spark, slice_rows, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SLICE_ROWS", slice_rows)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 8))
    points = (np.repeat(centres, 5, axis=0) + 0.25 * rng.normal(size=(200, 8))).tolist()
    points += [points[0], [2 * x for x in points[0]], [0.0] * 8, None, [], [float("nan")] * 8, [None, *points[1][1:]]]
    sound = [k for k in range(len(points)) if k < 202]
    unit = np.array([points[k] for k in sound])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    low = np.arange(len(sound))
    for _ in range(50):
        low = np.array([min([low[k], *low[near[k]]]) for k in range(len(low))])
    table = spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<double>").repartition(3)
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(table).collect()}
    assert near.sum() > 200 and len(got) == len(points)
    for k in range(len(points)):
        assert (got[k].n_links, got[k].component_id) == ((near[k].sum(), low[k]) if k in sound else (0, k))


def test_vectors_without_sound_rows(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert [(r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_vectors(table).orderBy("vec_id").collect()] == [(0, 1, True), (0, 2, True)]
