from perkwise.cli import main

main()
