import itertools
import random

import numpy as np

from docketlake.llm import boosting, main_text

# Pages made up for these tests.
WORDS = "court ruled that the claim, as filed, was late; but costs stay. Parties may appeal".split()


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _page(rng, tag, body):
    links = "".join(f"<li><a href=/{w}>{w}</a>" for w in rng.sample(WORDS, 5))
    return (
        f"<!DOCTYPE html><html><head><title>{_prose(rng, 4)}</title><style>p{{}}</style><script>var t='</p>';</script></head>"
        f"<body><nav><ul>{links}</ul></nav><div class=ad>{_prose(rng, 6)}</div><{tag}>{body}</{tag.split()[0]}>"
        f"<footer>&copy; {_prose(rng, 5)}</footer></body></html>"
    )


def test_articles_come_out_whole_on_pages_of_other_makes(spark):
    rng = random.Random(14)
    pages = [(i, _page(rng, "article", "".join(f"<p>{_prose(rng, 30)}</p>" for _ in range(4)))) for i in range(60)]
    trees = main_text.train(spark.createDataFrame([*pages, (99, None)], "id long, html string"), "html", "id")
    body = (
        f"<h1>Late&nbsp;claim</h1><p>{_prose(rng, 40)} R&amp;D <b>co</b>sts\n\n stay.<br>End<p>{_prose(rng, 40)}</p>"
        f"<div class='reader-comments'><p>{_prose(rng, 30)}</p></div><form>Your mail <input></form><p>{_prose(rng, 30)}"
    )
    got = []
    for tag in ("article", "div class='post-content'", "div"):
        rows = spark.createDataFrame([(_page(rng, tag, body), "x"), (None, "y"), ("", "y"), ("<script>1", "y")], "html string, text string")
        got += [r[0] for r in rows.select(main_text.main_text(spark, trees, "html")).collect()]
    parts = [p.split("</p>")[0] for p in body.split("<p>")]
    first = parts[1].replace("&amp;", "&").replace("<b>", "").replace("</b>", "").replace("<br>", " ")
    want = " ".join(f"Late claim {first} {parts[2]} {parts[4]}".split())
    assert got == [want, "", "", ""] * 3
    whole = _page(rng, "article", body)
    rows = spark.createDataFrame([(whole.replace("</head>", ""),), (whole.replace("</head><body>", ""),)], "html string")
    assert [r[0] for r in rows.select(main_text.main_text(spark, trees, "html")).collect()] == [want] * 2


KEPT = [
    '<p class="author">By {}</p>', '<figure><figcaption class="caption">{}</figcaption></figure>', '<p class="tags">{}</p>',
    '<div class="article-meta">{}</div>', '<section class="reviews"><p>{} The court liked it, and so did we.</p></section>',
    "<math><mi>{}</mi></math>", "<ul><li>{}<li>second</ul>", "<table><tr><td>{}<td>5</table>", "<p><a href=/x>{}</a></p>",
]
CUT = [
    '<div class="ad">{}</div>', "<aside>{}</aside>", '<div class="comments"><p>{} I think, that it is wrong.</p></div>', "<form>{}<input></form>",
    '<div class="cookie-notice">{}</div>', "<nav><a href=/1>{}</a></nav>", '<div class="sidebar"><p>{}</p></div>', "<script>{}</script>",
]


def test_an_article_keeps_its_own_parts_and_loses_foreign_ones():
    rng = random.Random(21)
    prose = lambda: "".join(f"<p>{_prose(rng, 30)}</p>" for _ in range(3))
    trees = main_text.fit_pages([_page(rng, "article", prose()) for _ in range(80)])
    for tag in ("article", "div"):
        for block, stays in [(b, True) for b in KEPT] + [(b, False) for b in CUT]:
            (got,) = main_text.article_texts([_page(rng, tag, prose() + block.format("Zebra") + prose())], trees)
            assert ("Zebra" in got) == stays, (tag, block)


def test_without_marked_pages_all_shown_text_is_kept(spark):
    df = spark.createDataFrame([(1, "<p>a<script>b</script><p>c"), (1, "<p>a<script>b</script><p>c"), (2, None)], "id long, html string")
    for rows in (df, df.limit(0)):
        trees = main_text.train(rows, "html", "id")
        assert sorted(r[0] for r in rows.select(main_text.main_text(spark, trees, "html")).collect()) == ["", "a c", "a c"][: 3 * (rows is df)]


def test_choices_are_the_best_of_all_consistent_ones():
    rng = random.Random(22)
    page = main_text._Page("")
    for _ in range(30):
        page.parents = [-1, *(rng.randrange(i) for i in range(1, 8))]
        odds, best = [rng.uniform(-2, 2) for _ in page.parents], []
        for states in itertools.product(range(3), repeat=7):  # outside, in the article, cut out of it
            path = [0, *states]
            steps = [(path[up], path[i]) for i, up in enumerate(page.parents) if i]
            if all(a <= b and (a, b) != (0, 2) for a, b in steps):
                best.append((sum(x if s == 1 else -x for x, s in zip(odds[1:], states, strict=True)), [s == 1 for s in path]))
        assert main_text._in_article(page, [False] * 8, odds) == max(best)[1]


def test_choices_never_contradict_an_ancestor():
    rng = random.Random(15)
    page = main_text._Page("<div>" * 0)
    page.parents = [-1, *(rng.randrange(i) for i in range(1, 12))]
    for _ in range(50):
        odds = [rng.uniform(-2, 2) for _ in page.parents]
        got = main_text._in_article(page, [False] * 12, odds)
        for i in range(1, 12):
            path, j = [], i
            while j > 0:
                path.append(got[j])
                j = page.parents[j]
            assert sum(a != b for a, b in zip(path, path[1:], strict=False)) <= 2 and (got[i] or True not in path[1:] or path[0] is False)


def test_boosted_trees_learn_a_rule_on_rows_not_seen():
    rng = np.random.default_rng(16)
    x = rng.normal(size=(4000, 3))
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > 0)).astype(float)
    trees = boosting.fit(x[:2000], y[:2000])
    assert ((trees.log_odds(x[2000:]) > 0) == y[2000:]).mean() > 0.95
