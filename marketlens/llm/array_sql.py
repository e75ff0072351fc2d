"""SQL expression builders for per-row array operations that run in near-linear time on long texts.

Spark re-evaluates a subexpression inside a lambda for every element, and ``slice`` and ``substr``
scan their input from the start. These builders avoid both costs.
"""

_CHUNK_SIZE = 1024


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Build SQL for an inclusive prefix scan. ``combine`` must be associative, e.g. ``{} + {}``."""
    combined = combine.format("so_far[at - shiftleft(1, level)]", "item")
    step = f"transform(so_far, (item, at) -> IF(at < shiftleft(1, level), item, {combined}))"
    levels = "sequence(0, int(log2(size(items) + 1)))"
    return let(
        "items", values, f"aggregate({levels}, items, (so_far, level) -> {step})"
    )


def split_into_chunks(text: str) -> str:
    """Build SQL that splits a text into fixed-size chunks for use with :func:`between`."""
    return f"regexp_extract_all({text}, '(?s).{{1,{_CHUNK_SIZE}}}', 0)"


def between(chunks: str, start: str, end: str) -> str:
    """Build SQL for the code points in ``[start, end)`` of a :func:`split_into_chunks` result."""
    chunk_indices = (
        f"sequence(int({start} / {_CHUNK_SIZE}), int({end} / {_CHUNK_SIZE}))"
    )
    joined_chunks = (
        f"array_join(transform({chunk_indices}, number -> get({chunks}, number)), '')"
    )
    return f"substr({joined_chunks}, {start} % {_CHUNK_SIZE} + 1, {end} - {start})"
