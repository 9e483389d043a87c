"""CLI entry point: `python -m thinfile --help`."""

from thinfile.cli import main

if __name__ == "__main__":
    main()
