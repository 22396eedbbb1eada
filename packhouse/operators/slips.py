"""Packing slips: customer aggregation, route ordering and row rendering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packhouse import form
from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import (
    SHARD_COL,
    colocated_join,
    look_up,
    keys_with_shard,
)
from packhouse.distributed.ordering import with_row_number, sort_and_checkpoint
from packhouse.functions.contacts import contact_line, delivery_line, postcode_key
from packhouse.functions.formatting import (
    format_money,
    format_quantity,
    format_raw,
    fill_missing,
    add_currency_prefix,
)
from packhouse.functions.sums import strict_sum
from packhouse.operators.orders import order_totals, with_submission_id
from packhouse.operators.pricing import RESPONSE_KEY

CUSTOMER_KEY = ("round_id", "nome")
CONTACT_LINES = ("contact_line", "payment_line", "address_line")

# Slips are sorted by ROUTE_ORDER, and rows within a slip by ROW_ORDER.
ROUTE_ORDER = ("route_key", "route_response_id")
ROW_ORDER = ("section", "item_no", "response_id")

_HEADER, _LINES, _FOOTER = 1, 2, 3
_CONTACT_FIELDS = (*form.CONTACT_FIELDS, "entrega")


def with_layout(responses: DataFrame, rounds: DataFrame) -> DataFrame:
    """Keep responses to known rounds and add ``windowed``, true if the form asks for a delivery window."""
    layouts = rounds.select(
        "round_id", (F.col("layout") == form.WINDOW_LAYOUT).alias("windowed")
    )
    return colocated_join(responses, layouts, ["round_id"])


def compute_route_order(responses: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return each round's customers in delivery order, with the response that determines their position."""
    customers = (
        with_layout(responses, rounds)
        .groupBy(*CUSTOMER_KEY)
        .agg(_first_on_route().alias("route"))
    )
    return number_stops(customers.select(*CUSTOMER_KEY, "route.*"))


def number_stops(customers: DataFrame) -> DataFrame:
    """Add ``stop_no``, the customer's 1-based position on the round's route."""
    return with_row_number(
        sort_and_checkpoint(customers, ["round_id", *ROUTE_ORDER]),
        ["round_id"],
        "stop_no",
    )


def build_customer_slips(
    responses: DataFrame, lines: DataFrame, rounds: DataFrame
) -> DataFrame:
    """Return one row per round and customer name, with route sort keys, contact details and totals.

    All contact details come from a single response: the first to answer the leftmost item that the
    customer ordered, or their first response if they ordered nothing.
    """
    source_response = F.min(
        F.struct(F.isnull("first_item"), "first_item", "response_id", *_CONTACT_FIELDS)
    )
    slips = (
        order_totals(with_layout(responses, rounds), lines)
        .groupBy(*keys_with_shard(responses, CUSTOMER_KEY), "windowed")
        .agg(
            _first_on_route().alias("route"),
            source_response.alias("source"),
            *_slip_aggregations(),
        )
    )
    source_cols = [f"source.{field}" for field in ("response_id", *_CONTACT_FIELDS)]
    return _with_contact_lines(
        slips.select("*", "route.*", *source_cols).drop("route", "source")
    )


def render_customer_slips(
    slips: DataFrame, lines: DataFrame, *extra_cols: str
) -> DataFrame:
    """Render the rows of each customer's slip. The result is unsorted but includes all sort keys."""
    return stack_sections(slips, lines, CUSTOMER_KEY, [*ROUTE_ORDER, *extra_cols])


def render_submission_slips(
    orders: DataFrame, lines: DataFrame, rounds: DataFrame
) -> DataFrame:
    """Render one slip per submission, so that customers with the same name are packed separately."""
    slip_key = ("round_id", "submission_id")
    response_key = keys_with_shard(orders, RESPONSE_KEY)
    required_cols = (
        *response_key,
        "ts",
        "nome",
        *_CONTACT_FIELDS,
        "n_packed",
        "qt",
        "total",
    )
    submissions = checkpoint(with_submission_id(orders.select(*required_cols)))
    source_response = F.min(F.struct("response_id", "nome", *_CONTACT_FIELDS))
    slips = (
        with_layout(submissions, rounds)
        .groupBy(*keys_with_shard(orders, slip_key), "windowed")
        .agg(source_response.alias("source"), *_slip_aggregations())
        .select("*", "source.*")
    )
    submission_lines = lines.join(
        submissions.select(*response_key, "submission_id"), response_key
    )
    return stack_sections(_with_contact_lines(slips), submission_lines, slip_key)


def stack_sections(
    slips: DataFrame,
    lines: DataFrame,
    key_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Union the header, line and footer rows of all slips, keeping each slip's ``key_cols`` and ``extra_cols``.

    Sharded rows stay in their shards. Unsharded slips are never collected into one partition: their rows are only
    brought together by the final sort, so a hot key such as a counter-sales name with millions of lines causes no skew.
    """
    keep_cols = keys_with_shard(slips, [*key_cols, *extra_cols])
    slips = checkpoint(
        slips.select(*keep_cols, "windowed", *CONTACT_LINES, "qt", "total")
    )
    enriched_lines = look_up(
        lines, slips.select(*keep_cols, "windowed"), key_cols, salt_by="response_id"
    )
    return (
        render_slip_header(slips, keep_cols)
        .unionByName(render_slip_lines(enriched_lines, keep_cols))
        .unionByName(render_slip_footer(slips, keep_cols))
    )


def render_slip_header(slips: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Render five rows per slip: a blank row, the contact, payment and address lines, and the column titles."""
    rows = [
        [],
        *([F.col(line)] for line in CONTACT_LINES),
        [F.lit(title) for title in form.SLIP_TITLES],
    ]
    return _build_static_rows(slips, keep_cols, _HEADER, rows)


def render_slip_lines(lines: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Render one row per order line: product, unit, unit price, quantity and amount."""
    cells = [
        fill_missing("produto"),
        fill_missing("medida"),
        format_money("preco"),
        _format_slip_quantity(),
        format_money("total"),
    ]
    return lines.select(
        *keep_cols,
        F.lit(_LINES).alias("section"),
        "item_no",
        "response_id",
        *_pad_and_alias_cells(cells),
    )


def render_slip_footer(slips: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Render three rows per slip: the totals, a line for writing in the delivery fee, and a blank row."""
    blank = F.lit("")
    total = F.when(
        F.col("windowed"), add_currency_prefix(format_raw(F.col("total")))
    ).otherwise(format_money("total"))
    rows = [
        [blank, blank, blank, _format_slip_quantity(), total],
        [blank, blank, F.lit(form.DELIVERY_FEE_LABEL)],
        [],
    ]
    return _build_static_rows(slips, keep_cols, _FOOTER, rows)


def number_slip_rows(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add ``line_no``, the 1-based row number within each slip."""
    if SHARD_COL in rows.columns:
        slip_window = Window.partitionBy(*key_cols, SHARD_COL).orderBy(*ROW_ORDER)
        return rows.withColumn(
            "line_no", F.row_number().over(slip_window).cast("bigint")
        )
    return with_row_number(
        sort_and_checkpoint(rows, [*key_cols, *ROW_ORDER]), key_cols, "line_no"
    )


def collapse_slip_rows(rows: DataFrame, line_expr: Column | None = None) -> DataFrame:
    """Collapse the ``n_printed`` rows of each sharded slip into one row, which makes the global sort far cheaper.

    If ``line_expr`` is given, it formats each row, and the slip becomes a final ``text`` value that is never unpacked.
    Unsharded slips can be arbitrarily large, so their rows are not collapsed.
    """
    if SHARD_COL not in rows.columns:
        return rows if line_expr is None else rows.withColumn("text", line_expr)
    collapsed_cols = (*ROW_ORDER, *form.GRID_CELLS)
    content = F.array(*form.GRID_CELLS) if line_expr is None else line_expr
    # Project the struct first so that Spark uses codegen; inside the aggregate it would be interpreted.
    with_row_struct = rows.withColumn(
        "_row", F.struct(*ROW_ORDER, content.alias("content"))
    )
    grid = F.sort_array(F.collect_list("_row"))["content"]
    serialized = (
        F.to_json(grid).alias("_grid")
        if line_expr is None
        else F.concat_ws("\n", grid).alias("text")
    )
    return (
        with_row_struct.groupBy(*rows.drop(*collapsed_cols).columns)
        .agg(serialized, F.count("*").alias("n_printed"))
        .withColumns(
            {
                name: F.lit(None).cast(rows.schema[name].dataType)
                for name in collapsed_cols
            }
        )
    )


def unpack_rows(packed: DataFrame) -> DataFrame:
    """Explode the slips from `collapse_slip_rows` in order and drop the sort keys. Uncollapsed rows pass through."""
    rows = packed.withColumn(
        "_cells", F.explode_outer(F.from_json("_grid", "array<array<string>>"))
    )
    cells = {
        name: F.coalesce(F.get("_cells", index), name)
        for index, name in enumerate(form.GRID_CELLS)
    }
    return rows.withColumns(cells).drop(
        "_grid", "_cells", "n_printed", *ROUTE_ORDER, *ROW_ORDER
    )


def _first_on_route() -> Column:
    """Select a customer's response with the lowest postal code or, on a delivery-window form, their first one."""
    # NaN sorts after every number, so unparseable codes go to the end of the route.
    postcode_sort_key = F.coalesce(postcode_key("cep"), F.lit(float("nan")))
    return F.min(
        F.struct(
            F.when(F.col("windowed"), 0.0)
            .otherwise(postcode_sort_key)
            .alias("route_key"),
            F.col("response_id").alias("route_response_id"),
            F.col("cep").alias("route_cep"),
        )
    )


def _slip_aggregations() -> list[Column]:
    return [
        F.sum("n_packed").alias("n_packed"),
        strict_sum("qt").alias("qt"),
        strict_sum("total").alias("total"),
    ]


def _with_contact_lines(slips: DataFrame) -> DataFrame:
    address = F.when(F.col("windowed"), delivery_line("endereco", "entrega")).otherwise(
        fill_missing("endereco")
    )
    return slips.withColumns(
        {
            "contact_line": contact_line("nome", "bairro", "celular"),
            "payment_line": fill_missing("pagamento"),
            "address_line": address,
        }
    )


def _format_slip_quantity() -> Column:
    return F.when(F.col("windowed"), format_raw(F.col("qt"))).otherwise(
        format_quantity("qt")
    )


def _build_static_rows(
    slips: DataFrame, keep_cols: Sequence[str], section: int, rows: list[list[Column]]
) -> DataFrame:
    """Emit a fixed set of rows for every slip, using each row's position in the section as its ``item_no``."""
    row_structs = [
        F.struct(F.lit(position).alias("item_no"), *_pad_and_alias_cells(cells))
        for position, cells in enumerate(rows, 1)
    ]
    placeholder_id = F.lit(0).cast("bigint").alias("response_id")
    return slips.select(
        *keep_cols,
        F.lit(section).alias("section"),
        placeholder_id,
        F.inline(F.array(*row_structs)),
    )


def _pad_and_alias_cells(cells: list[Column]) -> list[Column]:
    """Pad the cells with empty strings and alias them ``c1`` to ``c5``."""
    padded = cells + [F.lit("")] * (len(form.GRID_CELLS) - len(cells))
    return [
        cell.alias(name) for cell, name in zip(padded, form.GRID_CELLS, strict=True)
    ]
