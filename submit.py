"""Entry point for ``spark-submit``. Takes the same arguments as ``python -m tillflow``."""

import sys

from tillflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
