"""Tables that an operator writes between its steps."""

from routegraph.session import stored

__all__ = ["stored"]
