"""Article text of made-up pages that the network wasn't trained on."""

import tracemalloc

import numpy as np

from accesslens.llm import html_text as H


def test_accuracy_on_unseen_pages():
    rng, right, total = np.random.default_rng(99), 0, 0
    for _ in range(100):
        blocks = H._Blocks().read(H.training_page(rng))
        likely = H.trained().label([[H._described(b) for b in blocks]])[0]
        right += sum((likely >= 0.5) == [b[3] for b in blocks])
        total += len(blocks)
    assert right / total > 0.98


def test_blocks_of_odd_markup():
    read = lambda html: [block[0] for block in H._Blocks().read(html)]
    assert read("a < b &amp; c &lt;x&gt; <b>d</b>e<p>f<br>g<p>h") == ["a < b & c <x> de", "f g", "h"]
    assert read("<div title='x>y'>t</div><script>if(a<b){'</p>'}</script>ok<!-- <p>no --> so<style>x") == ["t", "ok so"]
    assert read("<ul><li>a<li>b</ul>1&nbsp;2") == ["a", "b", "1 2"]
    assert read("<p>" * 3000 + "x" + "<!-- never ends") == ["x"]


def test_pages(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>Head line</h1>"
        "<p>First  paragraph\nof the story.</p><p>Second one, a little longer than the first.</p></article>"
        "<section class=comments><p>What a story!</p></section><footer>Copyright</footer></body></html>"
    )
    df = spark.createDataFrame([(1, page, "x"), (2, None, "y"), (3, "", "z")], "page_id int, html string, text string")
    texts = {r.page_id: r.text for r in H.with_main_text(spark, df).collect()}
    assert texts == {1: "Head line\nFirst paragraph of the story.\nSecond one, a little longer than the first.", 2: "", 3: ""}


def test_long_and_deep_pages_beside_short_ones():
    short = "<body><nav><a href=/>Home</a></nav><article><h1>Head line</h1><p>First paragraph of the story.</p></article></body>"
    story = [f"Paragraph {n} of a very long story." for n in range(20_000)]
    long = "<body><article>" + "".join(f"<p>{p}</p>" for p in story) + "</article></body>"
    tracemalloc.start()
    texts = H.main_texts([short, long, None, *[short] * 60], H.trained())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts[1].split("\n") == story
    assert texts[2] == "" and {texts[0], *texts[3:]} == {"Head line\nFirst paragraph of the story."}
    assert peak < 150e6
    # Elements that are never closed nest ever more deeply.
    blocks = H._Blocks().read("<div>x" * 30_000)
    assert len(blocks) == 30_000 and max(len(path) for _, path, _, _ in blocks) <= 100


def test_groups_keep_order_and_bounds():
    sizes = [5, 1, 1, 1, 9, 30, 0, 0, 2]
    groups = list(H._groups(enumerate(sizes), 3, 10))
    assert [n for group in groups for n in group] == list(range(len(sizes)))
    assert all(len(g) <= 3 and (len(g) == 1 or len(g) * max(sizes[n] for n in g) <= 10) for g in groups)
    assert list(H._groups([], 3, 10)) == []
