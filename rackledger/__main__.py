"""Entry point for ``python -m rackledger`` and for ``spark-submit``."""

from rackledger.cli import main

if __name__ == "__main__":
    main()
