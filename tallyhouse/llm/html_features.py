"""CRF features for a page's leaf blocks: ancestor tags, text statistics and the amount of surrounding non-link text."""

from collections import Counter
from itertools import pairwise

from tallyhouse.llm.crf import Chain
from tallyhouse.llm.html_blocks import CONTENT_REGIONS, Block

# Transition types between consecutive blocks.
SAME_CONTAINER, SAME_REGION, OTHER_REGION = JOINTS = range(3)


def _informative_regions(blocks: list[Block]) -> list[list[str]]:
    """Return the names of each block's enclosing regions, excluding layout wrappers.

    A wrapper encloses the whole page, the ``main`` element, or content with a headline, regardless of its region name.
    """
    block_counts = Counter(
        region for block in blocks for region in block.element.regions
    )
    page_wide_regions = (
        region
        for region, n in block_counts.items()
        if n == len(blocks) and region[0] not in ("article", "main")
    )
    wrappers = {
        region
        for region in page_wide_regions
        if len(block_counts) > 1 or region[0] == "content"
    }
    for regions, tag in {
        (block.element.regions, block.element.block_tag) for block in blocks
    }:
        for depth, (name, _) in enumerate(regions):
            if name == "main" or name in CONTENT_REGIONS and tag == "h1":
                wrappers.update(
                    outer
                    for outer in regions[:depth]
                    if outer[0] not in CONTENT_REGIONS
                )
    return [
        [region[0] for region in block.element.regions if region not in wrappers]
        for block in blocks
    ]


def _select_content_region(blocks: list[Block], regions: list[list[str]]) -> str | None:
    """Return the most specific content region with a headline or at least a third of the largest one's non-link text."""
    prose_chars, headline_regions = Counter(), set()
    for block, names in zip(blocks, regions):
        if CONTENT_REGIONS.issuperset(names):
            prose_chars.update(dict.fromkeys(names, block.prose))
            headline_regions.update(names if block.element.block_tag == "h1" else ())
    candidates = headline_regions | {
        name
        for name, size in prose_chars.items()
        if 3 * size >= max(prose_chars.values())
    }
    return next(
        (name for name in ("article", "main", "content") if name in candidates), None
    )


def _transition_type(prev_block: Block, block: Block) -> int:
    if prev_block.element.regions != block.element.regions:
        return OTHER_REGION
    return (
        SAME_CONTAINER
        if prev_block.element.container == block.element.container
        else SAME_REGION
    )


def extract_features(blocks: list[Block]) -> Chain:
    """Build the CRF input chain of per-block features and transition types."""
    elements = [block.element for block in blocks]
    regions = _informative_regions(blocks)
    content_region = _select_content_region(blocks, regions)
    placements = [
        (
            "unmarked"
            if content_region is None
            else "inside" if content_region in names else "outside"
        )
        for names in regions
    ]

    # A container with a single block acts as a paragraph, so assign that block to the parent container.
    block_counts = Counter(elem.container for elem in elements)
    prose_chars = Counter()
    container_ids = [
        elem.container if block_counts[elem.container] > 1 else elem.outer_container
        for elem in elements
    ]
    for block, names, container_id in zip(blocks, regions, container_ids):
        prose_chars[container_id] += block.prose * CONTENT_REGIONS.issuperset(names)
    total_chars = prose_chars.total() or 1
    largest_container = max(prose_chars, key=prose_chars.get, default=None)
    # If the largest container is a section, the main text continues in its sibling sections.
    section_parents = {
        elem.outer_container
        for elem in elements
        if elem.container == largest_container and "section" in elem.ancestors
    }
    body_containers = {largest_container, *section_parents}

    features = []
    for block, names, container_id, placement, next_placement in zip(
        blocks, regions, container_ids, placements, [*placements[1:], None]
    ):
        element, boilerplate_regions = block.element, [
            name for name in names if name not in CONTENT_REGIONS
        ]
        # Cross the text features with the region, since they carry a different signal there than in unmarked text.
        context = boilerplate_regions[-1] if boilerplate_regions else placement
        text_features = {
            placement: element.block_tag,
            "size": min(block.text.count(" ").bit_length(), 6),
            "links": round(3 * block.link_share),
            "sentence": block.text[-1] in '.!?…。"”',
            "body": container_id in body_containers
            or element.outer_container in body_containers,
            "share": int(4 * prose_chars[container_id] / total_chars),
            "heads": element.block_tag == "h1" and next_placement,
        }
        features.append(
            [
                *(f"under {tag}" for tag in sorted(element.ancestors)),
                *(f"in {name}" for name in names),
                *(f"{context} {name} {value}" for name, value in text_features.items()),
                f"{placement} {content_region}",
                f"{context} {placement}",
                f"furniture {bool(boilerplate_regions)}",
            ]
        )
    return Chain(
        features,
        [
            _transition_type(prev_block, block)
            for prev_block, block in pairwise(blocks[:1] + blocks)
        ],
    )
