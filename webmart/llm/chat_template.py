"""A reversible chat template that escapes message text to prevent marker injection."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BOS_TOKEN = "<s>"
# Opening and closing turn markers for each standard role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Other roles are rendered by name, with markers before the role, before the text and after it.
NAMED_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")


class ChatTemplate:
    """Renders turns between markers, escaping any markers and ``reserved`` strings in the text.

    Escaping inserts a backslash after a control string's first character, even if backslashes are
    already there. This is reversible and leaves all other backslashes unchanged.
    """

    def __init__(
        self,
        roles: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        reserved: Sequence[str] = (),
    ):
        self.roles = dict(roles)
        self.markers = [
            BOS_TOKEN,
            *(m for pair in self.roles.values() for m in pair),
            *NAMED_MARKERS,
        ]
        control_strings = [*self.markers, *reserved]
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        self._role_of = {prefix: role for role, (prefix, _) in self.roles.items()}
        if len(self._role_of) < len(self.roles):
            raise ValueError("Every role needs an opening marker of its own.")
        # Lead with a character class so the alternation is only tried at those few characters.
        first_chars = re.escape(
            "".join(dict.fromkeys(control[0] for control in control_strings))
        )
        lookarounds = "|".join(
            rf"(?<={re.escape(control[0])})(?=\\*{re.escape(control[1:])})"
            for control in control_strings
        )
        self._control_start = f"[{first_chars}](?:{lookarounds})"

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return F.regexp_replace(text, self._control_start, r"$0\\")

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to recover the original text."""
        return re.sub(rf"({self._control_start})\\", r"\1", text)

    def render_turn(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of prefix, escaped body and suffix."""
        before_role, before_text, after_text = map(F.lit, NAMED_MARKERS)
        prefix = F.concat(before_role, self.escape(role), before_text)
        suffix = after_text
        for name, (start_marker, end_marker) in self.roles.items():
            prefix = F.when(role == name, start_marker).otherwise(prefix)
            suffix = F.when(role == name, end_marker).otherwise(suffix)
        return F.array(prefix, self.escape(text), suffix)

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into one ``(role, text)`` pair per turn."""
        _, *parts = re.split(f"({'|'.join(map(re.escape, self.markers))})", rendered)
        turns, previous_content = [], ""
        for marker, escaped in zip(parts[::2], parts[1::2]):
            content = self.unescape(escaped)
            if marker in self._role_of or marker == NAMED_MARKERS[1]:
                turns.append((self._role_of.get(marker, previous_content), content))
            previous_content = content
        return turns
