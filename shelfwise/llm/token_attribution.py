"""Token counts of the sections of a document.

Encoding each section by itself would count wrongly, as tokens depend on what
stands around them. Here a document is encoded once, whole. Every token's byte
span is joined with the spans of the sections, and a token that crosses a
boundary goes to one section by a fixed rule, so sections add up to the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import flat_text, tokens

#: Where a token that crosses a boundary counts: in the section of its first or of its last byte.
RULES = ("first", "last")


def section_tokens(docs: DataFrame, tokenizer: str, rule: str = "first") -> DataFrame:
    r"""Per document and section: ``doc_id``, ``section`` (from 0), ``n_bytes``,
    ``n_tokens``, and ``n_shared``, those of its tokens that reach into another section.

    Sections are lines; each ends with its ``\n``. A null or empty text is one
    section without tokens. Repeated rows are counted each for itself; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        for batch in batches:
            row = 0
            for ids, counts in encoder.encode(batch.column(1)):
                texts = batch.column(1).slice(row, len(counts)).fill_null("")
                (part,) = flat_text.slices(texts, size=1 << 62)
                sections = flat_text.lines(part)
                ends = encoder.n_bytes[ids].cumsum()
                starts = ends - encoder.n_bytes[ids]
                # A text's last line may be empty and start where the next text does: keep texts apart.
                text = np.repeat(np.arange(len(counts)), counts)
                place = sections.starts + sections.owners()
                opens = np.searchsorted(place, starts + text, side="right") - 1
                closes = np.searchsorted(place, ends - 1 + text, side="right") - 1
                size = len(sections.starts)
                chosen = opens if rule == "first" else closes
                last = np.append(sections.owners()[1:] != sections.owners()[:-1], True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + sections.owners())),
                        pa.array(np.arange(size) - sections.bounds[sections.owners()]),
                        pa.array(sections.ends - sections.starts + ~last),
                        pa.array(np.bincount(chosen, minlength=size)),
                        pa.array(np.bincount(chosen[opens != closes], minlength=size)),
                    ],
                    ["doc_id", "section", "n_bytes", "n_tokens", "n_shared"],
                )
                row += len(counts)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id bigint, section bigint, n_bytes bigint, n_tokens bigint, n_shared bigint")
