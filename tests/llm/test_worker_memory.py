"""What workers keep in memory between stages."""

import numpy as np
import pandas as pd

from tagflow.llm import subwords
from tagflow.llm.language import ContextTrees, _triples


def test_only_byte_pairs_that_occur_have_rows():
    # Texts made up for this test.
    texts = {"a": b"the cat sat on the mat", "b": b"der Hund und die Katze"}
    counts = []
    for lang, text in texts.items():
        triple, n = np.unique(_triples(np.frombuffer(text, dtype=np.uint8).astype(np.int32)), return_counts=True)
        counts.append(pd.DataFrame({"lang": lang, "triple": triple, "n": n}))
    trees = ContextTrees(["a", "b"], pd.concat(counts, ignore_index=True))
    pairs = {(b"\n\n" + t)[i : i + 2] for t in texts.values() for i in range(len(t))}
    assert len(trees._bits) == (len(pairs) + trees._size) * trees._size
    # After a pair that never occurs, the code depends on its second byte alone.
    after = lambda pair: trees.code_lengths(pair + b"t") - trees.code_lengths(pair)
    assert np.allclose(after(b"za"), after(b"ha"))
    assert not np.allclose(after(b"ca"), after(b"ha"))
    assert [trees.predict(t)[0] for t in texts.values()] == ["a", "b"]


def test_a_word_is_remembered_once():
    encoder = subwords.SubwordEncoder(subwords.tokenizer_json())
    plain = encoder.encode_words(["lantern"])
    assert encoder.encode_words(["lantern,"]).startswith(plain)
    kept = [part for memory in vars(encoder).values() if isinstance(memory, subwords._Parts) for part in memory]
    assert sorted(kept) == [",", "lantern", "lantern,"]
