"""All stages of the corpus pipeline on a small folder."""

import collections

import numpy as np

import corpus_pipeline
from feedmart.llm.packing import SEQUENCE_TOKENS
from feedmart.llm.tables import documents, stored
from feedmart.llm.tokens import encoder, tokenizer_path


def test_stages_keep_columns_and_pack_what_is_left(spark, sf0001):
    docs = documents(spark, sf0001)
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, sf0001), name)
        assert kept.schema.names == docs.schema.names and kept.exceptAll(docs).isEmpty()
        docs = kept
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and 0 < sizes[-1] < sizes[0]
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len({t.lower() for t in texts.values()}) == len(texts)
    packed = corpus_pipeline.run(spark, sf0001).collect()
    ids_of = encoder(tokenizer_path("byte_bpe_50k.json")).ids
    own, places = collections.defaultdict(list), collections.defaultdict(list)
    for r in packed:
        own[r.doc_id].append((r.piece, np.frombuffer(r.ids, "<u4").tolist()))
        places[r.sequence_id].append((r.offset, r.length))
    assert {i: [t for _, ids in sorted(pieces) for t in ids] for i, pieces in own.items()} == \
        {i: [*ids_of(t).tolist(), 0] for i, t in texts.items()}
    for spans in map(sorted, places.values()):
        ends = [0, *(offset + length for offset, length in spans)]
        assert [offset for offset, _ in spans] == ends[:-1] and ends[-1] <= SEQUENCE_TOKENS
