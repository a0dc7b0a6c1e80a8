"""``python -m tillroll``: see :mod:`tillroll.cli`."""

import sys

from tillroll.cli import main

main(sys.argv[1:])
