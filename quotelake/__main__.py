"""Entry point for ``python -m quotelake`` and ``spark-submit quotelake/__main__.py``."""

import sys

from quotelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
