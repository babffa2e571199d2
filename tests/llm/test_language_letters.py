import pytest

from starling.llm.language import clean


@pytest.mark.parametrize("text, want", [("½ ² ①", ""), ("12 -- _", ""), (None, ""), ("½ Cup", " ½ cup "), ("é", " é ")])
def test_only_letters_make_a_language(text, want):
    assert clean(text) == want
