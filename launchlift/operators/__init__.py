"""DataFrame-to-DataFrame operators of a launch-lift study."""
