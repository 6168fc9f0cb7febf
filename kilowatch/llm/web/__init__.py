"""Extract articles from web pages using each site's shared templates."""
