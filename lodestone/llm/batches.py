"""Walking texts in slices of bounded size inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def slices(texts: Sequence[str], most_chars: int) -> Iterator[slice]:
    """Consecutive slices of at most ``most_chars`` characters; a longer text is alone."""
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > most_chars:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
