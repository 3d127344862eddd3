"""Which labelled texts the letter statistics learn from."""

from __future__ import annotations

import numpy as np

from fareline.llm.language_id import fit_letters


def test_copies_do_not_crowd_out_other_texts(spark):
    rows = [(f"text {i} " + "abcdefghij"[i % 10] * (i + 3), name) for i in range(40) for name in ("xx", "yy")]
    once, often = (fit_letters(spark.createDataFrame(rows * n, "text string, language string"), 10) for n in (1, 30))
    assert np.array_equal(once.log_likelihood, often.log_likelihood)


def test_every_label_is_learned(spark):
    rows = [(f"text of {i}", f"l{i}") for i in range(230)]
    assert len(fit_letters(spark.createDataFrame(rows, "text string, language string")).languages) == 230
