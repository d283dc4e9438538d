"""Jobs that publish and consume claim messages through a queue."""
