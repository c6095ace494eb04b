"""Main text of HTML pages: a linear-chain conditional random field over their leaf blocks.

Each block is main text or not. Its features are the tags, classes and ids of its ancestors and the form of its
text; neighbouring blocks influence each other. Viterbi picks the best labelling of the whole page.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.page_blocks import Block, leaf_blocks
from tillroll.llm.sample_pages import labelled_pages


def features(block: Block) -> list[str]:
    """Names of the block's features: ancestors once for each time they occur, then form."""
    words = block.text.count(" ") + 1
    length = "1" if words < 3 else "3" if words < 10 else "10" if words < 25 else "25"
    linked = "none" if block.linked == 0 else "some" if block.linked < 0.5 else "most"
    form = [f"tag {block.tag}", f"words {length}", f"links {linked}", f"words {length} links {linked}"]
    form.append("sentence" if block.text[-1] in ".!?" else "no sentence")
    if "\N{COPYRIGHT SIGN}" in block.text:
        form.append("copyright")
    return [*block.ancestors, *form]


class PageModel:
    """Weights for main text against the rest, and for each pair of neighbouring labels."""

    def __init__(self):
        self.weight: dict[str, float] = {}
        self.pair = np.zeros((2, 2))

    def _unary(self, blocks: list[Block]) -> list[float]:
        get = self.weight.get
        return [sum(get(f, 0.0) for f in features(b)) for b in blocks]

    def fit(self, pages: list[tuple[list[Block], list[int]]], epochs: int = 8, rate: float = 0.3) -> PageModel:
        """Adagrad on the conditional likelihood; expected labels by the forward-backward recursion."""
        held: dict[str, float] = {}
        pair_held = np.full((2, 2), 1e-2)
        order = np.random.default_rng(0)
        for _ in range(epochs):
            for at in order.permutation(len(pages)):
                blocks, labels = pages[at]
                if not blocks:
                    continue
                score = np.zeros((len(blocks), 2))
                score[:, 1] = self._unary(blocks)
                ahead, back = score.copy(), np.zeros_like(score)
                for i in range(1, len(blocks)):
                    ahead[i] += np.logaddexp(*(ahead[i - 1][:, None] + self.pair))
                for i in range(len(blocks) - 2, -1, -1):
                    back[i] = np.logaddexp(*(self.pair + score[i + 1] + back[i + 1]).T)
                total = np.logaddexp(*ahead[-1])
                surplus = np.exp(ahead[:, 1] + back[:, 1] - total) - labels
                for block, extra in zip(blocks, surplus.tolist()):
                    for f in features(block):
                        held[f] = held.get(f, 1e-2) + extra * extra
                        self.weight[f] = self.weight.get(f, 0.0) * 0.9999 - rate * extra / held[f] ** 0.5
                change = np.zeros((2, 2))
                for i in range(1, len(blocks)):
                    change += np.exp(ahead[i - 1][:, None] + self.pair + score[i] + back[i] - total)
                    change[labels[i - 1], labels[i]] -= 1
                pair_held += change**2
                self.pair -= rate * change / np.sqrt(pair_held)
        return self

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page (Viterbi)."""
        (rest_rest, rest_main), (main_rest, main_main) = self.pair.tolist()
        rest, main, steps = 0.0, 0.0, []
        for unary in self._unary(blocks):
            from_main = main + main_rest > rest + rest_rest, main + main_main > rest + rest_main
            rest, main = max(main + main_rest, rest + rest_rest), max(main + main_main, rest + rest_main) + unary
            steps.append(from_main)
        label, out = main > rest, []
        for step in reversed(steps):
            out.append(label)
            label = step[label]
        return out[::-1]


@lru_cache(maxsize=1)
def trained_model() -> PageModel:
    """The model learned from the made-up labelled pages."""
    pages = [leaf_blocks(html) for html in labelled_pages()]
    return PageModel().fit([(blocks, [int(b.text.lstrip("© ").startswith("M")) for b in blocks]) for blocks in pages])


def main_text(html: str | None, model: PageModel) -> str:
    """Main blocks joined by line ends; empty for null or a page without any."""
    blocks = leaf_blocks(html or "")
    return "\n".join(b.text for b, main in zip(blocks, model.main_blocks(blocks)) if main)


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """`page_id`, `url`, `text` (main text of the whole `html`) and `n_chars` (its code points).

    One row per input row, repeats included; other columns are ignored. Null or empty pages, and pages of markup
    alone, have an empty text. White space inside a block, line breaks included, becomes one space.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or trained_model())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                texts = [main_text(html.as_py(), shared.value) for html in part.column(2)]
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    schema = T.StructType(
        [pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    )
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)
