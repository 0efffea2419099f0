"""Reassemble page elements from dump fragments split on the ``<page`` delimiter.

Nearly every fragment contains one complete page. However, the delimiter also occurs in comments, CDATA and longer
tag names, so an incomplete fragment is parsed together with subsequent ones before being treated as malformed.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress
from xml.parsers import expat

PAGE_DELIMITER = b"<page"

# Limits on lookahead size and <page> nesting depth when parsing a page that spans multiple fragments.
MAX_LOOKAHEAD_BYTES = 1 << 24
MAX_NESTED_PAGES = 3

_PAGE_TAG = re.compile(rb"<page[\s/>]")
_OPEN_COMMENT = re.compile(rb"(?s)<!--(?!.*-->)")


class _FragmentBuffer:
    """A lookahead buffer over consecutive fragments of a file."""

    def __init__(self, fragments: Iterable[bytes]):
        self._rest, self._seen = iter(fragments), deque()

    def take(self) -> bytes | None:
        return self._seen.popleft() if self._seen else next(self._rest, None)

    def upcoming(self) -> Iterator[bytes]:
        index = n_bytes = 0
        while n_bytes < MAX_LOOKAHEAD_BYTES:
            if index == len(self._seen):
                if (fragment := next(self._rest, None)) is None:
                    return
                self._seen.append(fragment)
            yield self._seen[index]
            index, n_bytes = index + 1, n_bytes + len(self._seen[index])


def _simple_page_length(fragment: bytes) -> int:
    """Return the length of the fragment's leading page if it is well-formed up to the first ``</page>``, else 0."""
    length = fragment.find(b"</page>") + len(b"</page>")
    with suppress(expat.ExpatError):
        expat.ParserCreate("UTF-8").Parse(fragment[:length], True)
        return length
    return 0


def _parse_page_length(fragment: bytes, lookahead: Iterator[bytes]) -> int:
    """Return the length of the page starting at ``fragment``, reading ahead as needed, or 0 if it is malformed."""
    parser = expat.ParserCreate("UTF-8")
    tag_stack = []
    end_offsets = []

    def handle_end_element(name: str) -> None:
        tag_stack.pop()
        if not tag_stack:
            end_offsets.append(parser.CurrentByteIndex)

    parser.StartElementHandler, parser.EndElementHandler = (
        lambda name, attributes: tag_stack.append(name),
        handle_end_element,
    )
    parser.SetReparseDeferralEnabled(False)
    offset = 0
    while fragment is not None and tag_stack.count("page") <= MAX_NESTED_PAGES:
        with suppress(expat.ExpatError):
            parser.Parse(fragment)
        if end_offsets:
            end = end_offsets[0] - offset
            end = (
                fragment.index(b">", end) + 1
                if fragment.startswith(b"</page", end)
                else end
            )
            # A page truncated inside CDATA appears to extend into the next page. Reject it if that page parses alone.
            return (
                0 if offset and _simple_page_length(fragment) == end else offset + end
            )
        if parser.ErrorCode:
            break
        offset = offset + len(fragment)
        fragment = next(lookahead, None)
    return 0


def iter_page_elements(fragments: Iterable[bytes]) -> Iterator[bytes | None]:
    """Yield each well-formed page from consecutive fragments, and ``None`` for each malformed page.

    Every fragment except the first in a file starts with ``PAGE_DELIMITER``. Commented-out pages are skipped.
    """
    fragments = _FragmentBuffer(fragments)
    while (fragment := fragments.take()) is not None:
        length = 0
        if _PAGE_TAG.match(fragment):
            length = _simple_page_length(fragment) or _parse_page_length(
                fragment, fragments.upcoming()
            )
            while len(fragment) < length:
                fragment += fragments.take()
            yield fragment[:length] or None
            if not length:
                continue
        if _OPEN_COMMENT.search(fragment, length):
            comment_end_positions = (
                n
                for n, next_fragment in enumerate(fragments.upcoming(), 1)
                if next_fragment.rfind(b"-->") > next_fragment.rfind(b"<!--")
            )
            for _ in range(next(comment_end_positions, 0)):
                fragments.take()
