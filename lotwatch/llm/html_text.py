"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass labels each block independently by its length, stop word density and link density. In the second pass,
ambiguous blocks, mostly short ones, take their label from the nearest classified block on either side. The approach
follows Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora", with the page's markup as an
extra signal. Python only splits pages into blocks; the rules are column expressions and require no shuffle.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lotwatch.llm import arrays
from lotwatch.llm.corpus import text_or_empty
from lotwatch.llm.html_blocks import BLOCK_TYPE, extract_blocks
from lotwatch.llm.html_layout import ARTICLE, FURNITURE

# The most common function words in English, German, French, Spanish and Russian.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their
    they this to was we were which will with you
    auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
    в и из к как на не о он от по с что это""".split()
)
# Block labels. Lowercase labels are ambiguous: the block needs a good neighbour on one side, or on both.
GOOD = "G"
BAD = "B"
NEEDS_ONE = "o"
NEEDS_BOTH = "b"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters; densities are fractions of words or characters."""

    short_length: int = 60
    long_length: int = 150
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Column) -> Column:
        """Label a block in isolation. Inside a marked article, low stop word density only makes it ambiguous.

        Inside possible boilerplate, even good prose needs one good neighbour, and other text needs two.
        """
        length = F.length(block["text"])
        in_article = block["zone"] == ARTICLE
        stop_density = block["n_stop_words"] / block["n_words"]
        link_limit = F.when(in_article, self.max_link_density_in_article).otherwise(
            self.max_link_density
        )
        is_prose = (length >= self.long_length) & (
            stop_density >= self.high_stop_density
        )
        return (
            F.when(block["headline"], NEEDS_ONE)
            .when(block["link_chars"] > link_limit * length, BAD)
            .when(~in_article & block["text"].contains("©"), BAD)
            .when(block["doubtful"], F.when(is_prose, NEEDS_ONE).otherwise(NEEDS_BOTH))
            .when(is_prose, GOOD)
            .when(in_article | block["heading"], NEEDS_ONE)
            .when(length < self.short_length, NEEDS_BOTH)
            .when(stop_density >= self.low_stop_density, NEEDS_ONE)
            .otherwise(BAD)
        )


def _classify_blocks(blocks_df: DataFrame, rules: BlockRules) -> DataFrame:
    """Add ``labels``, a string with one character per block.

    Link-free siblings of the lead block (the page's longest prose) aren't labelled bad, except for copyright notices.
    """

    def lead_sort_key(block: Column, label: Column) -> Column:
        return F.struct(
            (label == GOOD).alias("good"),
            (label != BAD).alias("possible"),
            F.length(block["text"]).alias("length"),
            block["parent"].alias("parent"),
        )

    def promote_lead_siblings(block: Column, label: Column) -> Column:
        is_sibling = F.col("lead.possible") & (block["parent"] == F.col("lead.parent"))
        is_plain_text = (
            (block["link_chars"] == 0)
            & ~block["text"].contains("©")
            & ~block["doubtful"]
        )
        is_lead = (
            is_sibling
            & (label != BAD)
            & (F.length(block["text"]) == F.col("lead.length"))
        )
        return (
            F.when(is_lead | (label == GOOD), GOOD)
            .when(is_sibling & is_plain_text, NEEDS_ONE)
            .otherwise(label)
        )

    labelled_df = blocks_df.withColumn("labels", F.transform("blocks", rules.label))
    with_lead_df = labelled_df.withColumn(
        "lead", F.array_max(F.zip_with("blocks", "labels", lead_sort_key))
    )
    return with_lead_df.withColumn(
        "labels",
        F.array_join(F.zip_with("blocks", "labels", promote_lead_siblings), ""),
    )


def _resolve_ambiguous_blocks(labels: Column, boundary_label: Column) -> Column:
    """Resolve each run of ambiguous blocks from its classified neighbours. ``boundary_label`` pads both ends."""
    padded = F.concat(boundary_label, labels, boundary_label)
    between_good = F.regexp_replace(padded, r"(?:(?<=G)(?=[ob]++G)|\G)[ob]", GOOD)
    # Propagate GOOD forwards, then backwards, through consecutive NEEDS_ONE blocks.
    after_good = F.regexp_replace(between_good, r"(?:(?<=G)|\G)o", GOOD)
    before_good = F.reverse(
        F.regexp_replace(F.reverse(after_good), r"(?:(?<=G)|\G)o", GOOD)
    )
    return F.split(F.substr(before_good, F.lit(2)), "")


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``: its good blocks, headline included, one per line.

    Menus, ads, comments and other clearly marked boilerplate are filtered out before the rules apply, so an ad in the
    middle of an article doesn't split it. The boundaries of a marked article count as good neighbours, and page
    boundaries as bad ones.

    Every input row produces an output row, including duplicates and rows with null ids. Null or empty HTML and pages
    without prose produce an empty string. Unclosed and unmatched tags are tolerated.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(BLOCK_TYPE)))
    def parse_blocks(html: pa.Array) -> pa.Array:
        chunks = (chunk.to_pylist() for chunk in arrays.iter_text_slices(html))
        blocks = (
            [extract_blocks(page, rules.stop_words) for page in chunk]
            for chunk in chunks
        )
        return pa.concat_arrays(
            [pa.array(chunk, pa.list_(BLOCK_TYPE)) for chunk in blocks]
        )

    candidates = F.filter(
        parse_blocks(text_or_empty("html")), lambda block: block["zone"] != FURNITURE
    )
    labelled_df = _classify_blocks(
        pages.select("page_id", "url", candidates.alias("blocks")), rules
    )
    boundary_label = F.when(F.get("blocks", 0)["zone"] == ARTICLE, GOOD).otherwise(BAD)
    final_labels = _resolve_ambiguous_blocks(F.col("labels"), boundary_label)
    good_texts = F.zip_with(
        "blocks",
        final_labels,
        lambda block, label: F.when(label == GOOD, block["text"]),
    )
    return labelled_df.select(
        "page_id", "url", F.array_join(good_texts, "\n").alias("text")
    )
