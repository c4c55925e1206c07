"""Formulas are part of the paragraph around them."""

from sessionlake.llm.html_blocks import blocks


def test_formulas_stay_in_their_paragraph():
    page = "<p>As <math><mrow><mi>x</mi><mo>=</mo><mn>2</mn><mspace/></mrow></math> holds, so.</p><p>Next.</p>"
    assert [b.text for b in blocks(page)] == ["As x=2 holds, so.", "Next."]
