"""Source spans under a filled character map, and pages with stray tags."""

import os
import random
import time

import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from ledgerflow.llm.html_text import read_blocks
from ledgerflow.llm.sentencepieces import MODEL, Aligner

# Characters that the map replaces by none, one or several others, made up into texts below.
PIECES = ["the", "ﬁ", "①", "Ａ", "\x1c", "​", "é", "　", "\t", " ", "½", "가", "ᄀ", "ᅡ", "😀", "\xad", "™", "日"]


def test_spans_follow_the_library(tmp_path):
    """The library's own map of compatible characters, in the given model."""
    rules, model = sentencepiece_model_pb2.ModelProto(), sentencepiece_model_pb2.ModelProto()
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        model.ParseFromString(f.read())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    processor, aligner = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString()), Aligner(model.SerializeToString())
    rng = random.Random(1)
    for text in ["", "\x1c", *("".join(rng.choices(PIECES, k=rng.randint(0, 9))) for _ in range(3000))]:
        ids = processor.encode(text)
        spans = aligner.spans(text.encode(), ids)
        assert len(spans) == len(ids)
        if text:
            assert aligner.rewrite(text.encode())[0].decode() == processor.normalize(text)
            assert spans[0][0] == 0 and (spans[1:, 0] == spans[:-1, 1]).all()


def test_stray_closing_tags_cost_no_search():
    start = time.process_time()
    assert len(read_blocks("<div>x</span>" * 60_000)) == 60_000
    assert time.process_time() - start < 10
