"""Packed ids against the tokenizer library run on whole texts."""

import os

import numpy as np
from tokenizers import Tokenizer

from quarry.llm import packing


def test_packed_ids_are_the_librarys_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    library = Tokenizer.from_file(path)
    # Odd strings made up for the test, with the vocabulary's special tokens among them.
    rng = np.random.default_rng(6)
    parts = ["<|endoftext|>", "<|startoftext|>", "<|", "|>", "endoftext", "É", "ß", "it's", "don'T", "12", "3", " ", " ", "\n", ".", ",", "!?", "(x)", "数据", "😀", "a|b", " "]
    texts = ["".join(rng.choice(parts, 25)) for _ in range(2000)] + ["", "word " * 6000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(docs).toPandas().sort_values(["doc_id", "start"])
    got = pieces.groupby("doc_id").tokens.agg(b"".join)
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i], "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], repr(text)
