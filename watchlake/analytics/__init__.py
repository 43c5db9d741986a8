"""Reports on Gold metrics, plus audience, behaviour and title analytics over cleaned events."""
