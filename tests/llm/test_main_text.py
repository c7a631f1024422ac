import numpy as np

from lakeloom.llm.main_text import main_text, practice, trained_labeller
from lakeloom.llm.page_blocks import read_blocks

# An invented page.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/x">News</a></li></ul></nav>
<div class="ad">Buy now</div><article><h1>A &amp; B</h1><p><b>First   <i>part</i>
 here<br><p>Second&nbsp;one &lt;x&gt;</p><script>var t="</p>";</script></article><form><p>Sign up</p></form><footer>&copy; us</footer></body></html>"""


def test_accuracy_on_layouts_it_has_not_seen():
    inputs, truth = practice(200, seed=77)
    right = [(x >= 0.5) == (y > 0) for x, y in zip(trained_labeller().chances(inputs), truth, strict=True)]
    assert np.concatenate(right).mean() > 0.98


def test_chances_do_not_depend_on_the_batch():
    inputs, _ = practice(30, seed=5)
    model = trained_labeller()
    for page, together in zip(inputs, model.chances([*inputs, inputs[0][:0]])[:-1], strict=True):
        assert np.allclose(model.chances([page])[0], together, atol=1e-4)


def test_text_of_pages(spark):
    long = f"<html><body><nav><a>x</a></nav><article>{'<p>word one</p>' * 30_000}</article></body></html>"
    pages = [PAGE, None, "", "<", "<html><body><footer>only this</footer>", long]
    rows = spark.createDataFrame([(p,) for p in pages], "html string").select(main_text(spark, "html")).collect()
    assert rows[0][0] == "A & B\nFirst part here\nSecond one <x>"
    assert [rows[1][0], rows[2][0]] == ["", ""] and rows[5][0].count("\n") == 29_999


def test_blocks_keep_their_path_and_links():
    blocks = read_blocks("<div class='a-b' id=c><p>x <a>link</a></div>tail")
    assert [(b.path, b.text, b.linked) for b in blocks] == [(("div", "class=a", "class=b", "id=c", "p"), "x link", 4), ((), "tail", 0)]


def test_formulas_and_objects_keep_their_text_and_silence_ends_with_the_parent():
    page = "<p>Energy is <math><mi>E</mi><mo>=</mo><mi>mc</mi></math> said he<div><object data=x>a map</object> of it</div><div><button>press</div><p>rest <object>of <b>it</b>"
    assert [b.text for b in read_blocks(page)] == ["Energy is E=mc said he", "a map of it", "rest of it"]
