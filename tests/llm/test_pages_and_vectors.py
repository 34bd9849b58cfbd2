"""Main text of pages and near-duplicate vectors on small made-up rows."""

import time

import numpy as np

from netlens.llm import main_text, vector_duplicates

# Made-up page.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this page better for you.</p></div><article><h1>A  &amp; B</h1><p>First <b>bold</b> words,
and a long sentence that goes on for quite a while.<p>Short.</p><script>var x = "<p>no</p>";</script><p>Last one.</p></article>
<section class="comments"><p>I disagree with all of this, and I want to say so at length.</p></section><footer>&copy; Us</footer></body>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav><a href=x>Menu</a></nav>"), (4, "u", "<nav><a href=x>Menu</a></nav>")]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 as text")).collect()
    found = {r["page_id"]: r["text"] for r in out}
    assert len(out) == 5 and found[1] == "A & B First bold words, and a long sentence that goes on for quite a while. Short. Last one."
    assert found[2] == found[3] == found[4] == ""


def test_open_head_and_empty_svg():
    blocks = main_text.leaf_blocks(PAGE)
    assert main_text.leaf_blocks(PAGE.replace("</head>", "")) == blocks
    assert main_text.leaf_blocks(PAGE.replace("</head><body>", "")) == [(tuple(e for e in path if e != "body"), *rest) for path, *rest in blocks]
    assert main_text.leaf_blocks(PAGE.replace("<h1>", '<svg class="a>b" /><svg/><h1>')) == blocks
    assert main_text.leaf_blocks(PAGE.replace("<h1>", "<svg><text>no</text></svg><h1>")) == blocks


def texts(page):
    return [text for _, text, _ in main_text.leaf_blocks(page)]


def test_flawed_markup():
    # Made-up fragments with common mistakes.
    for flaw in ('<a href="x"">', "<a title=it's>", '<a title = "a>b" x=\'>\'>', "<a b==c>", "<!-->", "<!--->", "<!-- > -->", "<img src=x>", "<button>Share</button>", "<object>", "<noscript>", "<svg/>", "<?x?>", "</>", "</1>"):
        assert texts(f"<p>par{flaw}agraph</p><p>Next.</p>") == ["paragraph", "Next."], flaw
    assert texts("<p>1 < 2 <3 <é and a<b>c</b></p>") == ["1 < 2 <3 <é and ac"]
    assert texts("<p>One</p><script>if (a < b) <p>no</p>") == ["One"]
    assert texts("<p>One</p><p class='x") == ["One"] and texts("<p>One</p><!-- no") == ["One"]


def test_large_broken_pages_take_no_long():
    start = time.process_time()
    for part in ("<a ", "<a b=", "<div>", "<b>", "<object>", '<a b="', "<p><b>x", "</", "<!--", "<svg ", "<aé"):
        main_text.leaf_blocks(part * ((1 << 20) // len(part)))
    assert time.process_time() - start < 20
    assert len(main_text.leaf_blocks("<div>" * 5000 + "x")[0][0]) == main_text.DEEPEST


def test_vectors_equal_brute_force(spark):
    own = np.random.default_rng(5)
    base = own.normal(size=(300, 16))
    vectors = np.concatenate([base, base[:60] + 0.12 * own.normal(size=(60, 16)), np.repeat(base[:1] + 0.01, 40, 0)])
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] * 16, 0), (1004, base[0].tolist(), None), (1005, [], 0)]
    out = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int").selectExpr("*", "1 as node"))
    found = {r["vec_id"]: r for r in out.collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (units @ units.T >= 0.93) & (np.arange(len(units)) % 2 == np.arange(len(units))[:, None] % 2)
    assert [found[i]["n_links"] for i in range(len(units))] == (near.sum(1) - 1).tolist()
    reach = np.linalg.matrix_power(near.astype(float), 16) > 0
    assert [found[i]["component_id"] for i in range(len(units))] == reach.argmax(1).tolist()
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i, _, _ in odd)


def test_groups_beyond_the_shards_are_whole(spark, monkeypatch):
    # Tiny shards, so that a group of 300 near copies spreads over far more than a vector is searched in.
    for name, value in {"SHARD": 8, "OVERLAP": 1, "MOST_OVERLAP": 1, "DENSE": 4, "BLOCK_BYTES": 1 << 14}.items():
        monkeypatch.setattr(vector_duplicates, name, value)
    own = np.random.default_rng(6)
    vectors = np.concatenate([own.normal(size=16) + 0.1 * own.normal(size=(300, 16)), own.normal(size=(100, 16))])
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = units @ units.T >= 0.93
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = {r["vec_id"]: r for r in vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert [found[i]["n_links"] for i in range(400)] == (near.sum(1) - 1).tolist()
    assert {found[i]["component_id"] for i in range(300)} == {0}


def test_audit_sees_rare_pairs(spark):
    # 20 pairs among 4,000 vectors; a search that found none of them must not pass.
    own = np.random.default_rng(7)
    base = own.normal(size=(3980, 32))
    vectors = np.concatenate([base, base[:20] + 0.01])
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    classes = spark.createDataFrame([(i, 1, 1, bytearray(u.tobytes())) for i, u in enumerate(units)], "node bigint, times bigint, label int, unit binary")
    audited = vector_duplicates.audited_links(classes, vector_duplicates.Scratch(spark, "audit"))
    assert audited.count() == 40
    nothing = classes.selectExpr("node", "0L as n_links")
    assert vector_duplicates.recall(classes, nothing, audited) == 0
