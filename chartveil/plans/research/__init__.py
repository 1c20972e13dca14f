"""Research analytics that use only the masked relations."""
