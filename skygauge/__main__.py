"""Entry point for ``python -m skygauge`` and ``spark-submit``."""

from skygauge.cli import main

if __name__ == "__main__":
    main()
