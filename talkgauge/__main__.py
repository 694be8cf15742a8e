"""Entry point for ``python -m talkgauge`` and for ``spark-submit``."""

from talkgauge.cli import main

if __name__ == "__main__":
    main()
