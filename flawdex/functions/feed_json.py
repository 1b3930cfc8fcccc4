"""Parse the JSON body of a feed page."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_union,
    concat,
    from_json,
    get,
    greatest,
    lit,
    regexp_extract_all,
    schema_of_variant,
    size,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from flawdex.functions.columns import ColumnOrName

OK = "ok"
CORRUPT = "corrupt"
BAD_ENVELOPE = "bad_envelope"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_STRING_PATTERN = r'"(?:[^"\\]+|\\.)*+"'
_NEXT_KEY_OR_BRACE_PATTERN = (
    rf'\G(?:[^"{{}}]+|{_STRING_PATTERN}(?!\s*:))*+([{{}}]|{_STRING_PATTERN})'
)


class PageBody:
    """Expressions for parsing a raw feed response, with items decoded as ``item_type``.

    Spark's JSON functions stop after the first value and ignore trailing content. To detect it,
    the body is wrapped in an array and followed by a sentinel derived from the body's hash. The
    sentinel is parsed as the second element only if the body is exactly one complete JSON value.
    """

    def __init__(self, body: Column, item_type: str):
        self._items_type = f"ARRAY<{item_type}>"
        self._seal = xxhash64(body)
        self._sealed = concat(
            lit('{"values":['),
            body,
            lit(',{"totalResults":'),
            self._seal.cast("string"),
            lit("}]}"),
        )

    def parse(self) -> Column:
        """Parse the body using the declared schema. Pass the result to `page`."""
        envelope = (
            f"STRUCT<totalResults BIGINT, result STRUCT<CVE_Items {self._items_type}>>"
        )
        return from_json(
            self._sealed,
            f"`values` ARRAY<{envelope}>, error STRING",
            _STRICT_JSON_OPTIONS,
        )

    def page(self, parsed: Column) -> Column:
        """Return a struct of ``status``, ``total_results`` and ``items``.

        The last two fields are null unless the status is ``ok``.
        """
        envelope = get(parsed["values"], 0)
        sentinel = get(parsed["values"], 1)
        matches_schema = parsed["error"].isNull() & (
            sentinel["totalResults"] == self._seal
        )
        typed_page = _json_page(
            envelope["totalResults"], envelope["result"]["CVE_Items"]
        )
        return when(matches_schema, typed_page).otherwise(self._untyped_page())

    def _untyped_page(self) -> Column:
        """Reparse the body as a variant to distinguish schema mismatches from malformed JSON."""
        document = try_parse_json(self._sealed)
        sentinel = try_variant_get(document, "$.values[1].totalResults", "bigint")
        total = try_variant_get(document, "$.values[0].totalResults", "variant")
        int_total = when(schema_of_variant(total) == "BIGINT", total.try_cast("bigint"))
        items = try_variant_get(
            document, "$.values[0].result.CVE_Items", self._items_type
        )
        return when(sentinel == self._seal, _json_page(int_total, items)).otherwise(
            _page(CORRUPT)
        )


def _json_page(total: Column, items: Column) -> Column:
    is_bad_envelope = total.isNull() | items.isNull()
    return when(is_bad_envelope, _page(BAD_ENVELOPE)).otherwise(_page(OK, total, items))


def _page(
    status: str, total: Column | None = None, items: Column | None = None
) -> Column:
    return struct(
        lit(status).alias("status"),
        lit(total).alias("total_results"),
        lit(items).alias("items"),
    )


def outline(json_text: ColumnOrName) -> Column:
    """Extract the structural tokens (keys and braces) of a JSON value, in order."""
    return regexp_extract_all(json_text, lit(_NEXT_KEY_OR_BRACE_PATTERN), 1)


def key_paths(tokens: ColumnOrName) -> Column:
    """Return the distinct dot-separated key paths, at any depth, from `outline` tokens."""

    def make_state(key_stack: Column, paths: Column) -> Column:
        return struct(key_stack.alias("open_keys"), paths.alias("paths"))

    def consume_token(acc: Column, token: Column) -> Column:
        key_stack, paths = acc["open_keys"], acc["paths"]
        parent_keys = F.slice(key_stack, 1, greatest(size(key_stack) - 1, lit(0)))
        path = array_append(parent_keys, try_parse_json(token).cast("string"))
        return (
            when(token == "{", make_state(array_append(key_stack, ""), paths))
            .when(token == "}", make_state(parent_keys, paths))
            .otherwise(
                make_state(path, array_union(paths, array(array_join(path, "."))))
            )
        )

    empty = array().cast("array<string>")
    return aggregate(
        tokens, make_state(empty, empty), consume_token, lambda acc: acc["paths"]
    )
