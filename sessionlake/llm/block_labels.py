"""Linear-chain conditional random field that tells main text from the other blocks of a page."""

from __future__ import annotations

import numpy as np

from sessionlake.llm.html_blocks import Block, blocks

#: Features of the enclosing elements: each is on if one of its marks encloses the block.
GROUPS = {
    "article": "article", "main": "main .main", "content": ".content .article .post .entry .story .body .text",
    "nav": "nav .nav .navigation .navbar .menu .breadcrumb .breadcrumbs .pagination .toc",
    "header": "header .header .masthead .logo .topbar", "footer": "footer .footer .copyright .legal",
    "aside": "aside .aside .sidebar .widget .rail",
    "ad": ".ad .ads .advert .advertisement .adverts .banner .sponsored .sponsor .promo .promotion",
    "notice": ".notice .cookie .cookies .consent .alert .warning .popup .modal .overlay .gdpr dialog",
    "form": "form button fieldset .form .signup .newsletter .subscribe .login .search",
    "comments": ".comment .comments .reply .replies .discussion .disqus",
    "more": ".related .share .social .recommended .recommendations .trending .tags .hidden",
    "title": "h1", "heading": "h2 h3 h4 h5 h6", "paragraph": "p blockquote pre", "item": "li td dd dt",
}
_OF_MARK = {mark: i for i, marks in enumerate(GROUPS.values()) for mark in marks.split()}
_ARTICLE, _HEADER = list(GROUPS).index("article"), list(GROUPS).index("header")
FEATURES = len(GROUPS) + 9


def features(page: list[Block]) -> np.ndarray:
    """One row for each block: what encloses it, and the look of its text."""
    out = np.zeros((len(page), FEATURES))
    g = len(GROUPS)
    for row, block in zip(out, page):
        for mark in block.inside:
            if mark in _OF_MARK:
                row[_OF_MARK[mark]] = 1
        text = block.text
        if row[_ARTICLE] and row[_HEADER]:
            row[_HEADER], row[g] = 0, 1  # the header of an article, not of the page
        row[g + 1] = 1
        row[g + 2] = block.linked
        row[g + 3] = block.linked > 0.7
        row[g + 4] = len(text) < 25
        row[g + 5] = len(text) > 100
        row[g + 6] = text[-1] in ".!?:;\"'”»"
        row[g + 7] = "©" in text
        row[g + 8] = min(text.count(","), 5) / 5
    return out


class BlockLabels:
    """Weights of the blocks' features, and of the labels' changes from block to block."""

    def __init__(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 400, rate: float = 0.1,
                 penalty: float = 0.02):
        """Fit to pages given as features and labels (1: main text) by gradient steps on the likelihood."""
        longest = max(len(y) for _, y in pages)
        x = np.zeros((len(pages), longest, FEATURES))
        y = np.zeros((len(pages), longest), int)
        real = np.zeros((len(pages), longest), bool)
        for i, (rows, labels) in enumerate(pages):
            x[i, :len(labels)], y[i, :len(labels)], real[i, :len(labels)] = rows, labels, True
        pair_real = real[:, 1:]
        true_pairs = np.zeros((2, 2))
        np.add.at(true_pairs, (y[:, :-1][pair_real], y[:, 1:][pair_real]), 1)
        self.weights, self.change = np.zeros(FEATURES), np.zeros((2, 2))
        size = FEATURES + 4
        first, second = np.zeros(size), np.zeros(size)
        for step in range(1, rounds + 1):
            one, pairs = self._expected(x, real)
            slope = np.concatenate([np.einsum("ptf,pt->f", x, (one - y) * real), (pairs - true_pairs).ravel()])
            slope = slope / len(pages) + penalty * np.concatenate([self.weights, self.change.ravel()])
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            self.weights, self.change = self.weights - move[:FEATURES], self.change - move[FEATURES:].reshape(2, 2)

    def _expected(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of main text at each block, and expected number of each change of label (forward, backward)."""
        own = np.zeros((*real.shape, 2))
        own[..., 1] = x @ self.weights
        steps = real.shape[1]
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for t in range(1, steps):
            reached = np.logaddexp(ahead[:, t - 1, :1] + self.change[0], ahead[:, t - 1, 1:] + self.change[1]) + own[:, t]
            ahead[:, t] = np.where(real[:, t, None], reached, ahead[:, t - 1])
        for t in range(steps - 2, -1, -1):
            after = own[:, t + 1] + behind[:, t + 1]
            left = np.logaddexp(after[:, :1] + self.change[:, 0], after[:, 1:] + self.change[:, 1])
            behind[:, t] = np.where(real[:, t + 1, None], left, 0.0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        one = np.exp(np.minimum(ahead[..., 1] + behind[..., 1] - total, 0.0))
        joint = ahead[:, :-1, :, None] + self.change + (own + behind)[:, 1:, None, :] - total[..., None, None]
        return one, (np.exp(np.minimum(joint, 0.0)) * real[:, 1:, None, None]).sum(axis=(0, 1))

    def decode(self, rows: np.ndarray) -> list[bool]:
        """Most likely labels of a page's blocks together (Viterbi)."""
        (stay0, to1), (to0, stay1) = self.change.tolist()
        zero, one, came = 0.0, 0.0, []
        for i, own in enumerate((rows @ self.weights).tolist()):
            if i:
                a, b = (zero + stay0 < one + to0), (zero + to1 < one + stay1)
                zero, one = max(zero + stay0, one + to0), max(zero + to1, one + stay1)
                came.append((a, b))
            one += own
        label = one > zero
        labels = [label] if len(rows) else []
        for back in reversed(came):
            label = back[label]
            labels.append(label)
        return labels[::-1]


def train_block_labels(pages: list[list[tuple[str, bool]]]) -> BlockLabels:
    """Learn from pages given as parts of markup in order, each labelled as main text or not."""
    known = []
    for parts in pages:
        page, labels = blocks("".join(markup for markup, _ in parts)), []
        for markup, main in parts:
            labels += [int(main)] * len(blocks(markup))
        if len(page) != len(labels):
            raise ValueError("a part of a labelled page ends within a block")
        if page:
            known.append((features(page), np.array(labels)))
    return BlockLabels(known)
