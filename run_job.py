"""Run one job over a folder of tables: see ``reelrank.run``."""

from reelrank.run import main

if __name__ == "__main__":
    main()
