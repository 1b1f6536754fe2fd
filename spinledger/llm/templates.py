"""Extract the main text of web pages by inferring each host's template from its pages.

A token's *occurrence vector* holds its count in each page of a host. Tokens emitted by the same
part of a template share a vector and form an equivalence class. A class is valid if its tokens
always appear in the same order and it nests with other classes instead of crossing them (Arasu and
Garcia-Molina, "Extracting Structured Data from Web Pages", 2003). The valid classes form the
template, the text between their tokens fills its slots, and the largest slot is the article.

Vectors are never materialized: each is fingerprinted with a regular aggregate. Pages are validated
and extracted independently, so skew (such as one host with a third of all pages) needs no special
handling. Neither do hosts with many layouts: only common tokens are joined to all of a host's
pages, while rare tokens are joined only to the pages that contain them.
"""

import json
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    collect_set,
    explode,
    inline,
    length,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    struct,
    to_json,
    xxhash64,
)

from spinledger.llm.corpus import apply_row_udf, text_or_empty, utf8_bytes
from spinledger.llm.markup import (
    CONTAINER_TAGS,
    KINDS,
    PROSE_TAGS,
    TEXT,
    Block,
    Element,
    Page,
)
from spinledger.toolkit.joins import broadcast_if_small, lookup_join
from spinledger.toolkit.parallelism import spread
from spinledger.toolkit.scratch import materialize, materialize_and_measure, release

_MIN_PAGES = 4
_SKELETON_SCHEMA = "sequence ARRAY<BIGINT>, tokens ARRAY<STRUCT<token: BIGINT, count: INT, chars: BIGINT>>"
# Tokens on at least this share of a host's pages fit in one row: at most ten average pages' worth.
_COMMON_SHARE = 0.1
# Containers with one of these tags get extra weight when searching for the article.
_MAIN_TAGS = frozenset({"article", "h1", "main"})
_MAIN_WEIGHT = 4
# Boilerplate text gets just enough weight to break ties when there is no other text.
_FIXED_TEXT_WEIGHT = 0.01
# A reply is a repeating element with one of these tags that starts with a byline, not a heading.
_REPLY_TAGS = frozenset({"article", "div", "li", "section"})
_LONGEST_BYLINE = 80
_SECTION_HEADINGS = frozenset({"h1", "h2", "h3"})


def infer_templates(pages: DataFrame, min_pages: int = _MIN_PAGES) -> DataFrame:
    """Infer each host's template as `(host, token, vector, pages, mean_chars, repeats, share)`.

    A class must appear on at least `min_pages` pages, regardless of its `share` of the host's
    pages. `repeats` is true if a token's count varies between the pages that contain it.
    """
    skeletons = materialize(_extract_skeletons(pages))
    templates = _infer_from_skeletons(skeletons, min_pages)
    release(skeletons)
    return templates


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return `(page_id, url, text, n_chars)` per row, inferring `templates` if none are given.

    The text is the article's blocks in page order, one per line, with character references decoded
    and whitespace collapsed. Elements marked up as menus, ads, forms, comments or similar are
    excluded, as are replies that the template lists after the article. Hosts with too few pages
    fall back to the markup and each page's own text distribution. Null html yields an empty string,
    and pages without a host are grouped as one host. Rows are not deduplicated, and other columns
    are ignored.
    """
    skeletons = _extract_skeletons(pages)
    if templates is None:
        skeletons = materialize(skeletons)
        templates = _infer_from_skeletons(skeletons, _MIN_PAGES)
    keyed_pages = spread(pages.select("page_id", "url", "html")).select(
        "*", _host(), _digest()
    )
    enriched_pages = _with_host_tokens(
        keyed_pages, skeletons, templates, "pages", "mean_chars", "repeats"
    )
    release(skeletons)
    text = apply_row_udf(
        _extract_page_text, "STRING", utf8_bytes("html"), "common", "rare"
    ).alias("text")
    texts = enriched_pages.select("page_id", "url", text)
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def hash_class_orders(
    sequence: list[int], members: list[dict]
) -> list[tuple[int, int | None]]:
    """Return a hash of each class's token order on a page, or None if the class is invalid there.

    Text-only classes are invalid, since a passage shared by many articles is not markup. When two
    classes cross, the one that appears on fewer pages is marked invalid.
    """
    class_by_token = {member["token"]: member["vector"] for member in members}
    support = {member["vector"]: member["pages"] for member in members}
    sizes = Counter(class_by_token.values())
    tokens_by_class = defaultdict(list)
    sequence = [token for token in sequence if token in class_by_token]
    for token in sequence:
        tokens_by_class[class_by_token[token]].append(token)
    order_hashes = {}
    for vector, tokens in tokens_by_class.items():
        pattern = tokens[: sizes[vector]]
        if tokens == pattern * (len(tokens) // len(pattern)) and any(
            t % KINDS != TEXT for t in pattern
        ):
            order_hashes[vector] = hash(tuple(pattern))
    while pair := _find_crossing_classes(
        [class_by_token[t] for t in sequence if class_by_token[t] in order_hashes],
        sizes,
    ):
        del order_hashes[
            min(
                pair,
                key=lambda vector: (
                    support[vector],
                    sizes[vector],
                    tokens_by_class[vector],
                ),
            )
        ]
    return [(vector, order_hashes.get(vector)) for vector in tokens_by_class]


def _extract_skeletons(pages: DataFrame) -> DataFrame:
    return (
        spread(pages.select("url", "html"))
        .select(
            _host(),
            _digest(),
            apply_row_udf(_parse_skeleton, _SKELETON_SCHEMA, utf8_bytes("html")).alias(
                "skeleton"
            ),
        )
        .select(
            "host", "digest", monotonically_increasing_id().alias("page"), "skeleton.*"
        )
    )


def _infer_from_skeletons(skeletons: DataFrame, min_pages: int) -> DataFrame:
    token_stats = (
        skeletons.select("host", "page", inline("tokens"))
        .groupBy("host", "token")
        .agg(
            bit_xor(xxhash64("page", "count")).alias("vector"),
            F.count("*").alias("pages"),
            avg("chars").alias("mean_chars"),
            (F.min("count") < F.max("count")).alias("repeats"),
        )
        .filter(col("pages") >= min_pages)
    )
    frequent_tokens = materialize(
        lookup_join(token_stats, skeletons.groupBy("host").count(), "host")
        .withColumn("share", col("pages") / col("count"))
        .drop("count")
    )
    order_hashes = apply_row_udf(
        lambda sequence, *lists: hash_class_orders(
            sequence, _parse_token_lists(*lists)
        ),
        "ARRAY<STRUCT<vector: BIGINT, order: BIGINT>>",
        "sequence",
        "common",
        "rare",
    )
    has_consistent_order = (F.count("order") == F.count("*")) & (
        F.min("order") == F.max("order")
    )
    valid_classes = (
        _with_host_tokens(skeletons, skeletons, frequent_tokens, "vector", "pages")
        .select("host", inline(order_hashes))
        .groupBy("host", "vector")
        .agg(has_consistent_order.alias("valid"))
        .filter("valid")
    )
    templates = materialize(
        frequent_tokens.join(valid_classes, ["host", "vector"], "semi")
    )
    release(frequent_tokens)
    return templates


def _find_crossing_classes(
    classes: list[int], sizes: Counter
) -> tuple[int, int] | None:
    """Return the first `(outer, inner)` pair where `outer` resumes while `inner` is still open."""
    stack, progress = [], Counter()
    for vector in classes:
        if not progress[vector]:
            stack.append(vector)
        if stack[-1] != vector:
            return vector, stack[-1]
        progress[vector] = (progress[vector] + 1) % sizes[vector]
        if not progress[vector]:
            stack.pop()
    return None


def _host() -> Column:
    host_pattern = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)"
    return lower(regexp_extract(text_or_empty("url"), host_pattern, 1)).alias("host")


def _digest() -> Column:
    return xxhash64(utf8_bytes("html")).alias("digest")


def _with_host_tokens(
    pages: DataFrame, skeletons: DataFrame, tokens: DataFrame, *fields: str
) -> DataFrame:
    """Join each page to its host's `common` tokens and to the `rare` tokens the page contains."""
    is_common = col("share") >= _COMMON_SHARE
    page_keys = ["host", "digest"]
    page_tokens = skeletons.select(*page_keys, explode("tokens.token").alias("token"))
    rare_tokens = lookup_join(
        page_tokens, tokens.filter(~is_common), ["host", "token"], "inner"
    )
    pages = lookup_join(
        pages,
        _collect_tokens_as_json(tokens.filter(is_common), ["host"], fields, "common"),
        "host",
    )
    return lookup_join(
        pages,
        _collect_tokens_as_json(rare_tokens, page_keys, fields, "rare"),
        page_keys,
    )


def _collect_tokens_as_json(
    tokens: DataFrame, keys: list[str], fields: tuple[str, ...], output_col: str
) -> DataFrame:
    """Collect each key's tokens and their `fields` as JSON, which is fastest to deserialize."""
    tokens_json = to_json(collect_set(struct("token", *fields))).alias(output_col)
    size_bytes = F.sum(octet_length("host") + octet_length(output_col))
    token_lists, metrics = materialize_and_measure(
        tokens.groupBy(keys).agg(tokens_json), size=size_bytes
    )
    return broadcast_if_small(token_lists, metrics["size"])


def _parse_token_lists(*lists: str | None) -> list[dict]:
    return [
        member
        for tokens_json in lists
        if tokens_json
        for member in json.loads(tokens_json)
    ]


def _parse_skeleton(content: bytes) -> tuple[list[int], list[tuple[int, int, int]]]:
    page, chars = Page(content), Counter()
    for element, count in page.chars_of(page.blocks).items():
        chars[element.token] += count
    return page.tokens, [
        (token, n, chars[token]) for token, n in Counter(page.tokens).items()
    ]


def _extract_page_text(content: bytes, *lists: str | None) -> str:
    page = Page(content)
    template = {member["token"]: member for member in _parse_token_lists(*lists)}
    for token in _find_duplicate_article_tokens(page, template):
        del template[token]
    boilerplate_chars = page.chars_of(
        [block for block in page.blocks if block.token in template]
    )
    slot = _find_main_content_slot(page, template, boilerplate_chars)
    content_elements = {slot}
    if "h1" not in slot.holds:
        preceding = page.elements[: page.elements.index(slot)]
        content_elements.update(
            [element for element in preceding if element.tag == "h1"][-1:]
        )
    for element in page.elements:
        if element.parent in content_elements:
            content_elements.add(element)
    # If even the main slot is mostly boilerplate, the host's pages are duplicates of one article.
    slot_stats = template.get(slot.token)
    is_duplicate = (
        slot_stats is not None
        and 2 * boilerplate_chars[slot] > slot_stats["mean_chars"]
    )
    blocks = [block for block in page.blocks if block.parent in content_elements]
    comment_blocks = _find_comment_blocks(page, blocks, template)
    return "\n".join(
        block.text
        for block in blocks
        if block not in comment_blocks
        and (is_duplicate or block.token not in template)
        and (block.parent.tag in PROSE_TAGS or 4 * block.chars > len(block.text))
    )


def _find_duplicate_article_tokens(page: Page, template: dict[int, dict]) -> set[int]:
    """Find article tokens mistaken for boilerplate because the host has duplicates of the article.

    Such text fills most of the innermost main container, which holds different text on other pages.
    """
    main_containers = {
        element for element in page.elements if _is_main_container(element)
    }
    main_containers -= {
        element.parent for element in main_containers if element.parent.tag != "article"
    }
    container_by_element = {}
    for element in page.elements:
        container_by_element[element] = (
            element
            if element in main_containers
            else container_by_element.get(element.parent)
        )
    candidate_blocks = defaultdict(list)
    for block in page.blocks:
        container = container_by_element[block.parent]
        if container and container.token in template and block.token in template:
            if template[block.token]["pages"] < template[container.token]["pages"]:
                candidate_blocks[container].append(block)
    if not candidate_blocks:
        return set()
    content_chars = page.chars_of(
        [block for block in page.blocks if block.token not in template]
    )
    return {
        block.token
        for container, blocks in candidate_blocks.items()
        if sum(block.chars for block in blocks) > content_chars[container]
        for block in blocks
    }


def _is_main_container(element: Element) -> bool:
    return element.tag in CONTAINER_TAGS and not _MAIN_TAGS.isdisjoint(element.holds)


def _find_comment_blocks(
    page: Page, blocks: list[Block], template: dict[int, dict]
) -> set[Block]:
    """Find the blocks in a slot that are reader comments but are not marked up as such.

    Comments are records with a byline that the template repeats after the last paragraph and
    labels with boilerplate, such as a heading above them or a link below each.
    """
    leading_blocks = defaultdict(list)
    for block in blocks:
        element = block.parent
        while element and len(leading_blocks[element]) < 2:
            leading_blocks[element].append(block)
            element = element.parent

    def is_record_with_byline(element: Element) -> bool:
        if element.tag not in _REPLY_TAGS or len(leading_blocks[element]) < 2:
            return False
        byline, body = leading_blocks[element]
        return (
            template.get(element.token, {"repeats": False})["repeats"]
            and _SECTION_HEADINGS.isdisjoint(element.holds)
            and len(byline.text) <= _LONGEST_BYLINE
            and byline.parent.token != body.parent.token
        )

    record_elements = set()
    for element in page.elements:
        if element.parent in record_elements or is_record_with_byline(element):
            record_elements.add(element)
    comment_blocks, is_labelled = set(), False
    for block in reversed(blocks):
        if block.parent in record_elements:
            comment_blocks.add(block)
        elif block.parent.tag == "p" and block.token not in template:
            return comment_blocks if is_labelled else set()
        is_labelled = is_labelled or (bool(comment_blocks) and block.token in template)
    return set()


def _find_main_content_slot(
    page: Page, template: dict[int, dict], boilerplate_chars: Counter
) -> Element:
    """Descend the element tree while one container holds most of the non-boilerplate text.

    Template elements are weighted by their mean text length, so a short article is found in the
    same slot as the host's long ones. A repeating container is one item of a list, such as a
    section, so the search stops at its parent.
    """
    token_counts = Counter(page.tokens)
    chars = page.chars_of(page.blocks)
    children = defaultdict(list)
    for element in page.elements[1:]:
        children[element.parent].append(element)

    def compute_weight(element: Element) -> float:
        use_template_mean = (
            element.token in template and token_counts[element.token] == 1
        )
        expected_chars = (
            template[element.token]["mean_chars"]
            if use_template_mean
            else chars[element]
        )
        content_chars = max(
            expected_chars - (1 - _FIXED_TEXT_WEIGHT) * boilerplate_chars[element], 0
        )
        return (
            content_chars * _MAIN_WEIGHT
            if _is_main_container(element)
            else content_chars
        )

    slot = page.root
    while slot.tag != "article" and children[slot]:
        articles = [
            child for child in children[slot] if {"article", "h1"} <= child.holds
        ]
        if len(articles) == 1:
            slot = articles[0]
            continue
        best_child = max(children[slot], key=compute_weight)
        direct_chars = chars[slot] - sum(chars[child] for child in children[slot])
        prose_weight = direct_chars + sum(
            compute_weight(child) for child in children[slot] if child.tag == "p"
        )
        repeats = template.get(best_child.token, {"repeats": True})["repeats"]
        if (
            best_child.tag not in CONTAINER_TAGS
            or (repeats and token_counts[best_child.token] > 1)
            or 2 * compute_weight(best_child)
            < direct_chars + sum(map(compute_weight, children[slot]))
            or 4 * prose_weight > compute_weight(best_child)
        ):
            break
        slot = best_child
    return slot
