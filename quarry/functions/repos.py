"""Column expressions that pull repository names and access keys out of
crawler log messages.  All are built-in expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker that starts the owner/name path of an API repository URL.
REPOS_URL_MARKER = "github.com/repos/"


def _strip_trailing_slashes(c: Column) -> Column:
    return F.regexp_replace(c, r"/+\z", "")


def repo_mention(message: Column) -> Column:
    """``owner/name`` named by a message, or null.

    Only messages containing ``Repo`` or ``repos`` can name one.  With
    ``Repo`` anywhere in the message: split on single spaces and take the token
    after the first token equal to ``Repo`` (the first token when none is);
    it counts only if it contains a slash.  Otherwise: the text between the
    first ``github.com/repos/`` and the next one (or the end), cut at the first
    ``?``, trailing slashes dropped, split on ``/``; the first two parts joined
    by a slash.  Nothing is trimmed, so text after the name is kept.
    """
    tokens = F.split(message, " ", -1)
    pos = F.array_position(tokens, "Repo")
    token = F.when(pos == 0, F.try_element_at(tokens, F.lit(1))).otherwise(
        F.try_element_at(tokens, (pos + 1).cast("int")))
    from_phrase = F.when(token.contains("/"), token)

    pieces = F.split(message, r"github\.com/repos/", 3)
    between = F.when(F.size(pieces) >= 2, F.try_element_at(pieces, F.lit(2)))
    path = _strip_trailing_slashes(F.substring_index(between, "?", 1))
    parts = F.split(path, "/", -1)
    from_url = F.when(
        F.size(parts) >= 2,
        F.concat(F.try_element_at(parts, F.lit(1)), F.lit("/"), F.try_element_at(parts, F.lit(2))))

    return (F.when(message.contains("Repo"), from_phrase)
            .when(message.contains("repos"), from_url))


def repo_join_key(message: Column) -> Column:
    """Bare repository name used to join log rows to the catalog, or null.

    For messages containing ``repos``: trailing slashes dropped, split on
    ``/``, the parts at zero-based positions 4 and 5 joined by a slash, cut at
    the first ``?``, then the text after the first slash (all of it when there
    is none).  Empty names give null.  The owner is discarded on purpose.
    """
    parts = F.split(_strip_trailing_slashes(message), "/", -1)
    joined = F.substring_index(F.array_join(F.slice(parts, 5, 2), "/"), "?", 1)
    name = F.when(F.instr(joined, "/") > 0,
                  F.try_element_at(F.split(joined, "/", 2), F.lit(2))).otherwise(joined)
    return F.when(message.contains("repos") & (name != ""), name)


def failed_access_key(message: Column) -> Column:
    """The access key of a failed request, or null.

    For messages that start with ``Failed`` and contain ``Access: ``: the text
    after the first ``Access: `` up to the next comma or the end, kept exactly.
    """
    return F.when(message.startswith("Failed") & message.contains("Access: "),
                  F.regexp_extract(message, "Access: ([^,]*)", 1))
