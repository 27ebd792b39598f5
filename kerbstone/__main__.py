"""Entry point for `python -m kerbstone`. This file can also be passed to spark-submit."""

import sys

from kerbstone.cli import main

sys.exit(main())
