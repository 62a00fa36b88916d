"""Ids and decoded texts equal those of the sentencepiece library."""

import random
import struct

from sentencepiece import SentencePieceProcessor

from logloom.llm import sentencepieces
from tests.llm.rows import documents


def test_words_runs_of_spaces_and_random_ids_equal_the_library():
    path = sentencepieces.model_path()
    ours, library, rnd = sentencepieces.piece_tokenizer(path), SentencePieceProcessor(model_file=path), random.Random(3)
    pieces = [p.replace("▁", " ") for p in ours.ids]
    texts = [" " * n + end for n in range(70) for end in ("", "the", "ъx\n")]
    texts += ["".join(rnd.choice(pieces) for _ in range(rnd.randrange(1, 7))) for _ in range(5000)]
    texts += ["".join(rnd.choice("aeinsrtl  hé\nüo.,1▁\x00😀") for _ in range(rnd.randrange(1, 40))) for _ in range(5000)]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert ours.round_trip(text) == (struct.pack(f"<{len(ids)}I", *ids), library.decode(ids)), repr(text)
    for _ in range(2000):
        ids = [rnd.randrange(rnd.choice([262, 32000])) for _ in range(6)]
        assert ours.decode(ids) == library.decode(ids), ids


def test_odd_documents(spark):
    texts = ["", None, " ", "Same.", "Same.", "<s> </s>", "word " * 200_000, "x" * 1_000_000, "a▁b\r\n\t"]
    docs = documents(spark, texts).unionByName(documents(spark, ["no id"]).selectExpr("n_chars AS doc_id", "* EXCEPT (doc_id)"))
    rows = sentencepieces.encoded(docs, sentencepieces.model_path()).collect()
    library = SentencePieceProcessor(model_file=sentencepieces.model_path())
    found = {r.doc_id: (bytes(r.ids), r.decoded) for r in rows}
    assert len(rows) == len(texts) + 1 and found[None][1] == "no id"
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert found[i] == (struct.pack(f"<{len(ids)}I", *ids), library.decode(ids))
    assert sentencepieces.encoded(docs.limit(0), sentencepieces.model_path()).count() == 0
