"""Models trained on posts and monitoring history."""
