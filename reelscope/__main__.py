from reelscope.cli import main

main()
