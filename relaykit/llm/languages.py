"""Which languages get statistics of their own."""

from __future__ import annotations

OWN_SHARE = 0.02  # a language with less of the text shares the pooled statistics


def own_languages(amounts: dict[str | None, int]) -> set[str]:
    """Languages that hold at least ``OWN_SHARE`` of all text: 50 at most, whatever the corpus.
    All others, null included, are pooled under the empty string."""
    total = sum(amounts.values())
    return {lang for lang, n in amounts.items() if lang and n >= OWN_SHARE * total}
