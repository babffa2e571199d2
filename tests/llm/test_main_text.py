import random
import time

import pytest

from starling.llm.main_text import main_text, minimum_cut

SENTENCE = "The river rose in the night, and by morning the lower streets were under water."


@pytest.mark.parametrize(
    ("page", "want"),
    [
        ('<p class="x"">A stray quote.</p>', "A stray quote."),
        ("<p title=don't>An apostrophe.</p><p>It's read.</p>", "An apostrophe. It's read."),
        ('<p title="a > b">A sign in a value.</p>', "A sign in a value."),
        ("<svg viewBox='0 0 1 1'/><p>After a drawing.</p>", "After a drawing."),
        ("<script>if (a</b) '</p>'</script ><p>After a script.</p>", "After a script."),
        ("<!--><p>After an empty comment.</p>", "After an empty comment."),
        ('<p data-id="comments">A name that is no id.</p>', "A name that is no id."),
        ("Text only, and never closed <p", "Text only, and never closed"),
    ],
)
def test_markup_as_browsers_read_it(page, want):
    assert main_text(page) == want


def test_short_pages_keep_their_text():
    assert main_text(f"<div><h1>Flood</h1><p>{SENTENCE}</p><p>It fell.</p></div>") == f"Flood {SENTENCE} It fell."
    assert main_text("<nav><a href='/'>Home</a></nav><p>Closed today.</p><footer>Imprint</footer>") == "Closed today."


def test_the_cut_keeps_a_linked_line_inside_an_article_and_drops_it_elsewhere():
    line = "<p><a href='/map'>A map of the flooded streets</a> is at the town hall</p>"
    inside = f"<div><p>{SENTENCE * 2}</p>{line}<p>{SENTENCE * 2}</p></div>"
    links = "<ul><li><a href='/1'>Older news</a></li><li><a href='/2'>Sport</a></li></ul>"
    assert "A map of" in main_text(inside)
    assert "A map of" not in main_text(f"<div><p>{SENTENCE * 2}</p></div><div>{links}{line}{links}</div>")


def test_time_grows_with_the_page():
    draw = random.Random(3)
    start = time.monotonic()
    leanings = [draw.uniform(-2, 2) for _ in range(16_000)]
    labels = minimum_cut(leanings, [(k - 1, k, 0.8) for k in range(1, 16_000)] + [(k - 3, k, 0.6) for k in range(3, 16_000)])
    assert len(labels) == 16_000
    for part in ("<a ", '<p a="', "<p a='\" ", "<!--", "<script>", "<svg "):
        main_text(part * 20_000)
    page = main_text(f"<p>{SENTENCE}</p>" * 16_000)
    assert page.count(SENTENCE) == 16_000 and time.monotonic() - start < 20
