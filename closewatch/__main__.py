from closewatch.cli import main

main()
