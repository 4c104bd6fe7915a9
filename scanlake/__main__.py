from scanlake.cli import main

main()
