"""Entry point for ``python -m flawdex`` and ``spark-submit``."""

from flawdex.cli import main

if __name__ == "__main__":
    main()
