"""``python -m ledgerloom.llm <command> --input DIR [--output DIR] [options]``."""

from ledgerloom.cli import get_module_commands, main
from ledgerloom.llm import queries

if __name__ == "__main__":
    main(functions=get_module_commands(queries))
