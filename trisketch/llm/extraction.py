"""Main-text extraction from HTML: a conditional random field labels each page's leaf blocks."""

from difflib import SequenceMatcher

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.llm.block_features import block_features
from trisketch.llm.chain_crf import ChainCrf
from trisketch.llm.frames import apply_chunked_udf, to_utf8_bytes, flatten_struct
from trisketch.llm.html_blocks import Page

BLOCK_SEPARATOR = "\n\n"


def fit_extractor(labelled: DataFrame, max_pages: int = 2_000) -> ChainCrf:
    """Train an extractor on ``labelled (html, main_text)``, where ``main_text`` is the expected
    output of :func:`extract_text`. Blocks are labelled by aligning them with it.

    Training uses at most ``max_pages`` pages, sampled by hash. Rows with a null in either column
    are dropped, and ``ValueError`` is raised if no blocks remain.
    """
    require_positive(max_pages=max_pages)
    schema = "features array<array<string>>, labels array<boolean>"
    examples = (
        labelled.dropna(subset=["html", "main_text"])
        .select(
            F.xxhash64("html", "main_text").alias("draw"),
            apply_chunked_udf(
                _build_training_examples,
                schema,
                to_utf8_bytes("html"),
                to_utf8_bytes("main_text"),
            ).alias("example"),
        )
        .orderBy("draw")
        .limit(max_pages)
        .select("example.*")
        .toArrow()
    )
    return ChainCrf.fit(
        examples["features"].to_pylist(), examples["labels"].to_pylist()
    )


def extract_text(pages: DataFrame, extractor: ChainCrf) -> DataFrame:
    """Extract the main text from each full ``html`` page, without a shuffle.

    Add ``text`` (the main blocks in page order, separated by blank lines), its length ``n_chars``,
    and the page's ``n_blocks`` and ``n_kept_blocks``.

    Character references are decoded, and whitespace within a block is collapsed to one space. A
    null or empty page, or one without main text, gives an empty string. Malformed or truncated
    markup is parsed on a best-effort basis. Each row's result depends only on its own ``html``.
    """

    def extract_page(html: bytes) -> tuple:
        page = Page(html.decode(errors="replace"))
        labels = extractor.decode(block_features(page))
        text = BLOCK_SEPARATOR.join(
            block.text for block, is_main in zip(page.blocks, labels) if is_main
        )
        return text, len(text), len(labels), sum(labels)

    schema = "text string, n_chars bigint, n_blocks bigint, n_kept_blocks bigint"
    return flatten_struct(
        pages,
        apply_chunked_udf(
            lambda batch: [*map(extract_page, batch)], schema, to_utf8_bytes("html")
        ),
    )


def _build_training_examples(
    sources: list[bytes], main_texts: list[bytes]
) -> list[tuple]:
    examples = []
    for html, main_text in zip(sources, main_texts):
        page = Page(html.decode(errors="replace"))
        expected_blocks = main_text.decode(errors="replace").split(BLOCK_SEPARATOR)
        matcher = SequenceMatcher(
            None, [block.text for block in page.blocks], expected_blocks, False
        )
        labels = [False] * len(page.blocks)
        for start, _, size in matcher.get_matching_blocks():
            labels[start : start + size] = [True] * size
        examples.append((block_features(page), labels))
    return examples
