"""Entry point for ``python -m auditframe`` and for ``spark-submit``."""

import sys

from auditframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
