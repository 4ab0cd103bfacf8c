import os

import numpy as np
import pytest

from lakeforge.llm.packing import WordIds


@pytest.mark.parametrize("text", ["A.B, c.", "don't. I'LL, 's.", "x.. .,", "é. É, ß.", "İ. Σ, é.", "1. a.,\nB.", "", "ﬁ, \t"])
def test_word_ids_equal_those_of_the_whole_text(text):
    ids = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert ids.of(text) == np.array(ids.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
